"""Column expressions and small executor-side helpers shared across jobs."""
