"""Enrollment analytics: eligibility, coverage spans, churn and member counts."""
