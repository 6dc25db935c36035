"""Tonelake ingests, maintains and analyses a music service's activity feeds with Spark."""
