"""Forecasts against a plain version on made-up days, and their error on the given tables."""

import datetime as dt
import random
from statistics import median

from carepulse import jobs
from carepulse.operators.forecast import forecast_staffing

DAY = dt.timedelta(days=1)
FIRST = dt.date(2024, 1, 1)


def test_against_plain_medians(spark):
    rng = random.Random(5)
    rows = [(name, FIRST + n * DAY, float(rng.randrange(-5, 200))) for name in "abc" for n in range(120) if rng.random() < 0.7]
    rows += [("closed", FIRST, 5.0), ("odd", FIRST + 100 * DAY, float("inf")), ("", FIRST + 100 * DAY, 1.0), (None, FIRST + 100 * DAY, 1.0)]
    as_of = FIRST + 105 * DAY
    schema = "provider_id string, work_date date, total_nurse_hours double"
    want = {}
    for name in "abc":
        past = {d: h for n, d, h in rows if n == name and as_of - 84 * DAY < d <= as_of}
        for i in range(1, 15):
            day = as_of + i * DAY
            same = [h for d, h in past.items() if d.weekday() == day.weekday()]
            want[name, day] = max(0.0, median(same or past.values()))
    want |= {("odd", as_of + i * DAY): 0.0 for i in range(1, 15)}
    table = spark.createDataFrame(rows, schema)
    for known in (table, table.where(table.work_date <= as_of)):  # later days change nothing
        got = {(r.provider_id, r.work_date): r.forecast_hours for r in forecast_staffing(known, as_of=as_of).collect()}
        assert got == want
    actual = {(r.provider_id, r.work_date): r.actual_hours for r in forecast_staffing(table, as_of=as_of).collect()}
    held = {(n, d): h for n, d, h in rows}
    assert actual == {key: held.get(key) for key in want}
    assert forecast_staffing(table.limit(0)).count() == 0


def test_better_than_last_week(spark, sf001):
    rows = jobs.forecast_staffing(spark, sf001).collect()
    hours = {}
    for r in jobs.silver_daily(spark, sf001).select("provider_id", "work_date", "total_nurse_hours").collect():
        hours[r[0], r[1]] = hours.get((r[0], r[1]), 0) + r[2]
    as_of = max(day for _, day in hours) - 14 * DAY
    errors, plain = [], []
    for r in rows:
        weeks = [r.work_date - 7 * k * DAY for k in range(1, 7)]
        last = next((hours[r.provider_id, day] for day in weeks if as_of - 28 * DAY < day <= as_of and (r.provider_id, day) in hours), None)
        if r.actual_hours is not None and last is not None:
            errors.append(abs(r.forecast_hours - r.actual_hours))
            plain.append(abs(last - r.actual_hours))
    assert len(errors) > 1000 and median(errors) < 0.9 * median(plain)
