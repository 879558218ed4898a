"""The warehouse's tables as DataFrame plans: staging, dimensions, order lines, facts, marts and checks."""
