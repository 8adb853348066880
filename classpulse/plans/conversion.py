"""Registration and conversion jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classpulse.config import DEFAULTS, RunSettings
from classpulse.operators import conversion as cv
from classpulse.operators import sessions as ss
from classpulse.operators.entities import dominant_area
from classpulse.plans.common import warehouse_root
from classpulse.plans.entities import dominant_area_of, user_area_of, users_as_of
from classpulse.plans.visitors import daily_between
from classpulse.session import materialize
from classpulse.sources.sinks import publish_day
from classpulse.sources.tables import Tables


def new_registrations(spark: SparkSession, tables_dir: str, s: RunSettings = DEFAULTS) -> DataFrame:
    """Accounts registered on the run day by product, channel and area."""
    t = Tables(spark, tables_dir)
    return cv.new_registrations(users_as_of(t, s), dominant_area_of(t, s), s.day)


def registered_total(spark: SparkSession, tables_dir: str, s: RunSettings = DEFAULTS) -> DataFrame:
    """Registered accounts per product, channel and area."""
    t = Tables(spark, tables_dir)
    return cv.registered_total(users_as_of(t, s), user_area_of(t, s))


def purchase_conversion(spark: SparkSession, tables_dir: str, s: RunSettings = DEFAULTS) -> DataFrame:
    """Share of the 1-, 7- and 30-day registrants who also ordered in the window."""
    t = Tables(spark, tables_dir)
    return cv.purchase_conversion(users_as_of(t, s), t.order_changes, s.day)


def registration_reports(
    spark: SparkSession, tables_dir: str, s: RunSettings = DEFAULTS, out_dir: str | None = None, lifetime: DataFrame | None = None
) -> DataFrame:
    """Daily registration job: writes the day's registrations, all registered accounts and the
    share of registrants who ordered as ``report_day`` partitions of D; returns the registrations.
    ``lifetime`` is the visitor lifetime snapshot of D; ``None`` rebuilds it from the event log."""
    t = Tables(spark, tables_dir)
    root = out_dir or warehouse_root(spark, tables_dir)
    users, area = users_as_of(t, s), user_area_of(t, s, lifetime)
    reports = {
        "new_registrations": cv.new_registrations(users, dominant_area(area), s.day),
        "registered_total": cv.registered_total(users, area),
        "purchase_conversion": cv.purchase_conversion(users, t.order_changes, s.day),
    }
    day = F.lit(s.run_date)
    written = {
        name: publish_day(df.withColumn("report_day", day), f"{root}/{name}", "report_day", s.day) for name, df in reports.items()
    }
    return written["new_registrations"].where(F.col("report_day") == day).drop("report_day")


def signup_conversion(spark: SparkSession, tables_dir: str, s: RunSettings = DEFAULTS) -> DataFrame:
    """Registrations from new visitors and returning guests on the run day."""
    t = Tables(spark, tables_dir)
    # The daily history and the lifetime table feed four inputs below; each is
    # computed once and cut from its lineage in the shared checkpoint folder.
    history = materialize(daily_between(t, s.history_start, s.day, s))
    lifetime = materialize(ss.visitor_lifetime(history, None))
    day = history.where(F.col("event_date") == F.lit(s.day).cast("date"))
    return cv.signup_conversion(
        users_as_of(t, s), user_area_of(t, s, lifetime), day, ss.new_visitors(lifetime, s.day), s.day
    )
