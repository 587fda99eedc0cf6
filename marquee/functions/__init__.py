"""Column expressions evaluated inside Spark: distance, buckets, text, time."""
