"""Whole jobs and endpoints over a folder of stored tables.

Each public function takes ``(spark, root)``, where ``root`` holds the tables as
``<root>/<name>.parquet``, and returns a DataFrame. Jobs that write do so under the session's
checkpoint folder and return what they read back.
"""
