"""tillroll: incremental point-of-sale analytics on Spark.

Workbook exports from coffee-shop tills are scanned in parallel, cleaned and
fingerprinted with built-in column expressions, validated, and loaded through
three layers (staging, clean, daily mart) with high-water marks, range
backfills and keyed upserts, in batch or as a Structured Streaming job.
"""

__version__ = "0.1.0"
