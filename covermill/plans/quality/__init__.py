"""Data quality checks for the claim, line, enrollment and utilization feeds."""
