"""End-to-end batch jobs. Each takes DataFrames or paths and publishes its output."""
