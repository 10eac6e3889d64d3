"""Column expressions, and the small per-picture helpers that run inside tasks."""
