"""Silver tables for jobs that start from the source extracts.

``conformed`` gives the Silver form of extracts without writing them: the
conform step is a projection, so Catalyst folds it into the Parquet scan and
prunes every column a downstream query does not use.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ..functions.conform import to_silver
from ..sources.files import read_extract

# Load time of a run over the supplied extracts: midnight of the run date.
RUN_LOAD_TIME = dt.datetime(2026, 4, 1, 0, 0, 0)


def conformed(spark: SparkSession, source_dir: str, tables, loaded_at=RUN_LOAD_TIME) -> dict[str, DataFrame]:
    """Silver DataFrames (decimals to decimal(12,2), audit columns) for ``tables``."""
    return {t: to_silver(read_extract(spark, source_dir, t), t, loaded_at) for t in tables}
