"""Calendar dimension: the days ending at a run day with report labels."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classpulse.functions.timeutil import iso_week


def date_spine(spark: SparkSession, day: str, n: int = 30) -> DataFrame:
    """The ``n`` days ending at ``day``, each tagged with ``day``, its ISO week label,
    month label and school-year start (latest 1 September on or before it)."""
    end = dt.date.fromisoformat(day)
    start = end - dt.timedelta(days=n - 1)
    days = spark.range(1).select(F.explode(F.sequence(F.lit(start), F.lit(end))).alias("date"))
    sept = F.make_date(F.year("date"), F.lit(9), F.lit(1))
    school_year = F.when(F.col("date") >= sept, sept).otherwise(F.make_date(F.year("date") - 1, F.lit(9), F.lit(1)))
    return days.select(
        "date", F.lit(end).alias("run_day"), iso_week(F.col("date")).alias("iso_week"),
        F.date_format("date", "yyyy-MM").alias("month"), school_year.alias("school_year_start"),
    )
