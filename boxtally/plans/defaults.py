"""Default parameters for plans."""

from datetime import date, datetime

from pyspark.sql import SparkSession

from boxtally.jobs.loads import Run
from boxtally.jobs.warehouse import Warehouse

# The first day of the 2025-26 regular season; earlier games of that season are preseason.
OPENING_DAY = date(2025, 10, 21)
RUN = Run(datetime(2026, 4, 1, 13, 0))
RUN_DATE = RUN.time.date()


def open_warehouse(spark: SparkSession, path: str | None) -> Warehouse:
    """Open the warehouse at ``path``, or a temporary warehouse if no path is given."""
    return Warehouse(spark, path) if path else Warehouse.temporary(spark)
