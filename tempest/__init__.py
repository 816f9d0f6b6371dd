"""tempest: keyed sensor and event analytics on Spark DataFrames.

Every operator takes and returns DataFrames. Batch operators work on stored
tables; the ``streaming`` package runs the same logic as Structured Streaming
jobs with watermarks and checkpointed state.
"""

__all__ = ["session", "schemas"]
