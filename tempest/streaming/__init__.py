"""Structured Streaming versions of the jobs: file or topic streams in, checkpointed sinks out."""
