"""Jobs that load the registry and maintain stored tables."""
