"""Batch jobs that modify the warehouse. Each job is safe to rerun after a failure."""
