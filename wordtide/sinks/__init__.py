"""Output sinks: message formats and idempotent Parquet writers."""
