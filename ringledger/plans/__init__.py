"""Jobs composed from the operators: the incremental ticket load, backfill, retries and reports."""
