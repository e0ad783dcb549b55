"""Structured Streaming jobs. Each takes a `Job`, resumes from its checkpoint and writes each row exactly once."""
