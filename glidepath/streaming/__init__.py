"""Structured Streaming jobs that consume the message log and resume from checkpoints."""
