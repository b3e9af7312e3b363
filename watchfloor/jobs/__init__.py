"""Batch jobs that write files or maintain tables. Each is safe to rerun after an interruption."""
