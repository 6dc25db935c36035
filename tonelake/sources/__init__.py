"""Data sources: Kafka, recorded messages, exported tables and storage listings."""
