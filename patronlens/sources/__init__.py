"""Data sources and sinks: table definitions, the warehouse, scratch storage and Kafka."""
