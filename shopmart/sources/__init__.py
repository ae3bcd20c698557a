"""Readers and writers for landing files, warehouse tables, exports and synthetic data."""
