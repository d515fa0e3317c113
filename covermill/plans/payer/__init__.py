"""The payer metrics table: member counts, per member per month (PMPM) cost and utilization."""
