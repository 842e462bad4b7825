"""DataFrame operators: ingestion, aggregation, lookups, log scans, submissions."""
