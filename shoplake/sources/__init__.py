"""Reading raw tables and storing versioned warehouse tables."""
