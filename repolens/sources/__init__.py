"""Sources and sinks: topics (Kafka or directory-backed), JSON, text, Parquet and Avro files."""
