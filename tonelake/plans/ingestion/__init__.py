"""Jobs that run the landing, archiving and monitoring streams over recorded messages."""
