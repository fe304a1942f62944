"""Structured Streaming jobs over table streams.

Sources are folders of Parquet files read in file order.  Aggregates keep
their running values in the state store (no watermark where no row may be
dropped for lateness) and append the changed groups of each micro-batch to
a stored log read as the latest row per key; ingest jobs use the file sink,
whose commit log makes each row land exactly once across restarts.
"""
