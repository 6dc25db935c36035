"""Jobs that detect compromised, shared and fake accounts."""
