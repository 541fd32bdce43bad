"""Read-only analyses. Each provides a DataFrame transformation and an entry point that reads from a data directory."""
