"""Match result metrics."""
