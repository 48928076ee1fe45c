"""trialhouse: a Spark lakehouse for clinical-trial data.

Incremental extraction with per-table watermarks, landing as Parquet,
conform and upsert into Silver, Gold marts and reports, and the row-count,
key and reference checks between the layers.
"""

__version__ = "0.1.0"
