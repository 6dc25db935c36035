"""Health checks for topics, feeds and data lake files."""
