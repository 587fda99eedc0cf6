"""Ratings and business-directory analytics on Spark.

The package is organised by role:

* ``marquee.sources``   -- readers for the raw inputs (catalog tables, rating
  lines, percent-delimited text, JSON documents) and text sinks.
* ``marquee.functions`` -- column expressions (distance, buckets, formatting).
* ``marquee.operators`` -- DataFrame-to-DataFrame operators (ordinals,
  fragment layouts, lookups, audits, data-quality checks, rating analytics,
  search, splits and evaluation).
* ``marquee.plans``     -- end-to-end jobs over a folder of input tables.
* ``marquee.streaming`` -- the same loads and layouts as Structured Streaming
  jobs.
"""

__version__ = "0.1.0"
