"""Structured Streaming jobs over arriving landing files, with checkpointed progress."""
