"""Structured Streaming runners: checkpointed sinks, keyed stores and state."""
