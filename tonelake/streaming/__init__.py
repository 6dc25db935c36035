"""Long-running streaming jobs: ingestion, quarantine, archiving, monitoring and live views."""
