"""Monthly claim metrics, their underlying transformations, and supporting reports."""
