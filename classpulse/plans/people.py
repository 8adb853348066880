"""Jobs that follow people over time: identity, retention, audience history, use per organisation."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classpulse.config import DEFAULTS, RunSettings
from classpulse.operators import items as it
from classpulse.operators import people
from classpulse.operators import sessions as ss
from classpulse.operators.forecast import account_features, score_accounts, train_return_model
from classpulse.plans import items
from classpulse.plans.common import clean, days, warehouse_root
from classpulse.plans.entities import org_dim, users_as_of
from classpulse.plans.visitors import daily_between, lifetime_through
from classpulse.session import materialize
from classpulse.sources.sinks import publish_period
from classpulse.sources.tables import Tables


def visitor_identity(spark: SparkSession, tables_dir: str, s: RunSettings = DEFAULTS) -> DataFrame:
    """Accounts and devices joined into persons, from all visits up to the run day."""
    return people.visitor_identity(lifetime_through(Tables(spark, tables_dir), s.day, s))


def visitor_retention(spark: SparkSession, tables_dir: str, s: RunSettings = DEFAULTS) -> DataFrame:
    """Share of each week's new devices that come back in every later week of the history."""
    columns = ["event_date", "action_title", "product_id", "device_id", "country"]
    visits = ss.session_input(clean(Tables(spark, tables_dir), s.history_start, s.history_end, s, columns=columns), s)
    return people.visitor_retention(visits, dt.date.fromisoformat(s.history_end))


def audience_history_backfill(
    spark: SparkSession, tables_dir: str, s: RunSettings = DEFAULTS, out_dir: str | None = None
) -> DataFrame:
    """Lifetime audience per product and channel at the end of every day of the history.

    Writes one ``count_date`` partition per day and replaces every day of the
    history, those without rows too.
    """
    root = out_dir or warehouse_root(spark, tables_dir)
    daily = daily_between(Tables(spark, tables_dir), s.history_start, s.history_end, s)
    history = people.audience_history(daily, dt.date.fromisoformat(s.history_end))
    covered = days(s.history_start, s.history_end)
    stored = publish_period(history, f"{root}/audience_history", "count_date", covered)
    return stored.where(F.col("count_date").between(F.lit(covered[0]), F.lit(covered[-1]))).select(*history.columns)


def organization_usage(spark: SparkSession, tables_dir: str, s: RunSettings = DEFAULTS, period_days: int = 30) -> DataFrame:
    """Registered and active accounts and reading time per school over the 30 days up to the run day."""
    t = Tables(spark, tables_dir)
    first = (s.run_date - dt.timedelta(days=period_days - 1)).isoformat()
    reading = it.item_user_daily(items.sessions_between(t, first, s.day, s))
    return people.organization_usage(org_dim(t, s), users_as_of(t, s), daily_between(t, first, s.day, s), reading)


#: Day on which the return of accounts is predicted, and the days before it whose two following weeks the model learns from.
FORECAST_DAY = dt.date(2026, 10, 17)
TRAINING_OFFSETS = (14, 17, 20, 23)


def return_forecast(
    spark: SparkSession, tables_dir: str, s: RunSettings = DEFAULTS, out_dir: str | None = None, day: dt.date = FORECAST_DAY
) -> DataFrame:
    """Chance that each account known on ``day`` is active in the next two weeks, and whether it was.

    The model learns from cutoffs at least two weeks before ``day``, so no later day
    has a part in it. It is saved under ``return_model`` to score other days with.
    """
    t, start = Tables(spark, tables_dir), dt.date.fromisoformat(s.history_start)
    daily = daily_between(t, s.history_start, s.history_end, s).where(people.is_account(F.col("active_user")))
    active = materialize(daily.select("active_user", "event_date").distinct())
    examples = account_features(active, start, [day - dt.timedelta(days=n) for n in TRAINING_OFFSETS])
    model = train_return_model(examples)
    model.write().overwrite().save(f"{out_dir or warehouse_root(spark, tables_dir)}/return_model")
    return score_accounts(model, account_features(active, start, [day]))
