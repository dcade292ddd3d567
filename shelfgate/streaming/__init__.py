"""Structured Streaming jobs that keep checks and reports up to date and resume from checkpoints."""
