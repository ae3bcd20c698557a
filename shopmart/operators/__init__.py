"""DataFrame transformations for staging, marts and reports, and their skew-safe utilities."""
