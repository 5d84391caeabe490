"""Batch jobs. Each takes its inputs and a warehouse, and is safe to retry after a failure."""
