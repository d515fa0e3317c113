"""Generic DataFrame operations, independent of the claims and licensing domains."""
