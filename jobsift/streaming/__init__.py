"""Structured Streaming jobs whose output is unaffected by micro-batch boundaries and restarts."""
