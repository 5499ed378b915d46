"""Readers and writers at the edges of the engine: Parquet stores, topic records, landed feeds."""
