"""Cost reports: trends, payment lag, subtotals and distributions."""
