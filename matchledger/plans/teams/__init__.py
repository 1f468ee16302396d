"""Team form, streaks, head-to-head records and expected points."""
