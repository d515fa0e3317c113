"""Look-back checks for whether each pharmacy claim is preceded by a professional claim."""
