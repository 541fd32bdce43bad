"""Batch jobs that store their results under a storage root and can be restarted at any point."""
