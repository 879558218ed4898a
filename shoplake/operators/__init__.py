"""Reusable DataFrame operators: de-duplication, allocation, ranking, incremental loads, history and checks."""
