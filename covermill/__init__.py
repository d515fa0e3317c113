"""Spark jobs for health-claims reporting and for migrating insurance licensing records."""

__version__ = "0.1.0"
