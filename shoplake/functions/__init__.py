"""Column expressions and the calendar."""
