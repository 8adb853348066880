"""Small mergeable summaries of a day, from which any later period is answered without its events.

Which devices were there is kept as theta sketches, which can be united, intersected and
subtracted; how long things took as KLL sketches, which give quantiles. Both
stay exact while there are few values and keep a fixed size beyond that.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Log2 of the hashes that a theta sketch keeps: a standard error of 0.8%.
THETA_SIZE = 14
#: Values that a KLL sketch keeps at its top level: ranks are within about 0.4% of the right ones.
KLL_SIZE = 800


def device_sketches(events: DataFrame) -> DataFrame:
    """(product_id, event_date, devices): a theta sketch of each day's devices."""
    return events.groupBy("product_id", "event_date").agg(F.theta_sketch_agg("device_id", THETA_SIZE).alias("devices"))


def audience_change(sketches: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Devices kept, gained and lost between any two weeks of [first, last], per product.

    Weeks start on Monday. A product has a row for every two weeks of the period
    of which at least one has a device. ``sketches`` is the result of :func:`device_sketches`.
    """
    monday = F.date_trunc("week", "event_date").cast("date")
    weekly = sketches.groupBy("product_id", monday.alias("week")).agg(F.theta_union_agg("devices", THETA_SIZE).alias("devices"))
    start = first - dt.timedelta(days=first.weekday())
    weeks = F.sequence(F.lit(start), F.lit(last), F.expr("interval 7 days"))
    # One entry per week of the period for each product.
    products = weekly.groupBy("product_id").agg(F.map_from_entries(F.collect_list(F.struct("week", "devices"))).alias("_by_week"))
    pairs = products.withColumn("week_a", F.explode(weeks)).withColumn("week_b", F.explode(weeks)).where("week_a < week_b")
    a, b = (F.try_element_at("_by_week", F.col(c)) for c in ("week_a", "week_b"))
    pairs = pairs.select("product_id", "week_a", "week_b", a.alias("_a"), b.alias("_b")).where("_a is not null or _b is not null")

    def without(one: str, other: str):
        return F.theta_sketch_estimate(F.coalesce(F.theta_difference(one, other), F.col(one)))

    return pairs.select(
        "product_id", "week_a", "week_b",
        F.coalesce(F.theta_sketch_estimate(F.theta_intersection("_a", "_b")), F.lit(0)).alias("kept"),
        F.coalesce(without("_b", "_a"), F.lit(0)).alias("gained"),
        F.coalesce(without("_a", "_b"), F.lit(0)).alias("lost"),
    )


def duration_sketches(values: DataFrame) -> DataFrame:
    """(product_id, event_date, measure, durations) from rows with a ``value`` each."""
    return values.groupBy("product_id", "event_date", "measure").agg(
        F.kll_sketch_agg_bigint("value", KLL_SIZE).alias("durations")
    )


def monthly_percentiles(sketches: DataFrame) -> DataFrame:
    """Number of values, median and 95th percentile per product, month and measure."""
    month = F.date_format("event_date", "yyyy-MM").alias("month")
    merged = sketches.groupBy("product_id", month, "measure").agg(F.kll_merge_agg_bigint("durations", KLL_SIZE).alias("_all"))
    return merged.select(
        "product_id", "month", "measure", F.kll_sketch_get_n_bigint("_all").alias("n"),
        F.kll_sketch_get_quantile_bigint("_all", F.lit(0.5)).alias("median"),
        F.kll_sketch_get_quantile_bigint("_all", F.lit(0.95)).alias("p95"),
    )
