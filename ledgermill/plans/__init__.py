"""Batch jobs that persist their results to a warehouse and are safe to rerun after an interruption."""
