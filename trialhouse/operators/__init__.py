"""Generic table operators: incremental extraction, upsert, validation."""
