"""Migration of legacy licensing records, with pre- and post-migration checks."""
