"""Jobs that load, repair and rewrite stored tables. Each is safe to interrupt and rerun."""
