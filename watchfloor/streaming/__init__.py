"""Structured Streaming jobs. Each stores its checkpoints and tables in one directory and resumes from it."""
