"""Jobs that build the warehouse tables used by reporting tools."""
