"""Dataset specs, the partitioned trip lake and ingest of monthly files."""
