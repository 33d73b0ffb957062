"""Response cache jobs."""
