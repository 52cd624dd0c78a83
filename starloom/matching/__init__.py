"""Entity resolution for inconsistently written product and place names."""
