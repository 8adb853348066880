"""The return forecast on real visits and on made-up ones."""

import datetime as dt
import os
import random

import pytest

from classpulse.operators.forecast import account_features, score_accounts, train_return_model
from classpulse.plans import people, visitors
from classpulse.sources.tables import Tables

DAY = dt.date(2026, 10, 17)


def ordered_pairs(scored):
    """Share of pairs of a returned and a lost account in which the first has the greater score."""
    came, lost = ([s for s, r in scored if r is wanted] for wanted in (True, False))
    return sum((a > b) + (a == b) / 2 for a in came for b in lost) / (len(came) * len(lost))


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_orders_accounts_as_well_as_their_active_days(spark, scale):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    rows = {r.active_user: r for r in people.return_forecast(spark, tables).collect()}
    daily = visitors.daily_between(Tables(spark, tables), "2026-09-01", "2026-10-31")
    days = {}
    for user, day in daily.select("active_user", "event_date").distinct().collect():
        if user and user.lower() != "null":
            days.setdefault(user, set()).add(day)
    known = {u: sum(d <= DAY for d in seen) for u, seen in days.items() if min(seen) <= DAY}
    assert rows.keys() == known.keys()
    assert all(r.returned == any(0 < (d - DAY).days <= 14 for d in days[u]) for u, r in rows.items())
    model = ordered_pairs([(r.probability, r.returned) for r in rows.values()])
    simple = ordered_pairs([(known[u], r.returned) for u, r in rows.items()])
    mean = sum(r.probability for r in rows.values()) / len(rows)
    came = sum(r.returned for r in rows.values()) / len(rows)
    assert model >= simple - 0.03 and abs(mean - came) < 0.1, (model, simple, mean, came)


def test_later_days_change_no_probability(spark):
    rng = random.Random(2)
    start = dt.date(2026, 9, 1)
    rows = [(f"a{u}", start + dt.timedelta(days=d)) for u in range(200) for d in range(61) if rng.random() < (u % 20) / 40]

    def forecast(visits):
        active = spark.createDataFrame(visits, "active_user string, event_date date")
        model = train_return_model(account_features(active, start, [DAY - dt.timedelta(days=n) for n in (14, 20)]))
        return {r.active_user: r.probability for r in score_accounts(model, account_features(active, start, [DAY])).collect()}

    every, cut = forecast(rows), forecast([r for r in rows if r[1] <= DAY])
    assert every.keys() == cut.keys() and all(abs(every[u] - cut[u]) < 1e-9 for u in every)
