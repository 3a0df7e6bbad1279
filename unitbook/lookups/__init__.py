"""Simple back-office queries over a registry directory."""
