"""Statistical models of claims and members."""
