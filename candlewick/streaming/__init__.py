"""Structured Streaming jobs: checkpointed, restartable, with results equal to the batch forms."""
