"""Column expressions for text, numbers, dates and football rules."""
