"""Sources and sinks: Parquet tables, raw CSV drops, staging and keyed upserts."""
