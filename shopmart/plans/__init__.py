"""Jobs run by a scheduler. Each is safe to retry after a failure."""
