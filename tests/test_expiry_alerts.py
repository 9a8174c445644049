"""Expiry alerts of a stream, against looking at every suggestion on every day."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from uptake import jobs
from uptake.streaming import expiry_alerts


def plain_version(versions, end, lead):
    """(guid: day of the alert) from each suggestion's latest version on each day."""
    history = {}
    for v in versions:
        history.setdefault(v["guid"], []).append(v)
    alerts = {}
    for guid, rows in history.items():
        for day in range(min(r["day"] for r in rows), end + 1):
            latest = max((r for r in rows if r["day"] <= day), key=lambda r: (r["recency"], r["day"], r["row"]))
            if latest["ignored"] and day <= latest["expiry"] <= day + lead:
                alerts[guid] = (day, latest["expiry"], latest["country"])
                break
    return alerts


def test_each_suggestion_is_alerted_once_whatever_the_batches(spark, sf0001, tmp_path):
    raw, types = jobs.versions(spark, sf0001), jobs.type_map(spark, sf0001)
    end = (raw.agg(F.max("generated_date")).first()[0] - dt.date(1970, 1, 1)).days
    want = plain_version(expiry_alerts._versions(raw, types, jobs.RULES).where("guid IS NOT NULL").collect(), end, 3)

    lake, store = os.path.join(tmp_path, "lake"), os.path.join(tmp_path, "store")
    ordered = raw.orderBy("generated_date", "_order_row").drop("_order_file", "_order_row").toPandas()
    # The second cut falls inside an extract day.
    for i, (a, b) in enumerate(((0, 700), (700, 1501), (1501, len(ordered)))):
        spark.createDataFrame(ordered[a:b], raw.drop("_order_file", "_order_row").schema).coalesce(1).write.parquet(f"{lake}/{i}")
        expiry_alerts.start(spark, f"{lake}/*", types, store).awaitTermination()
    expiry_alerts.close_day(spark, store, dt.date(1970, 1, 1) + dt.timedelta(days=end))
    expiry_alerts.start(spark, f"{lake}/*", types, store).awaitTermination()

    number = lambda day: (day - dt.date(1970, 1, 1)).days
    got = expiry_alerts.alerts(spark, store).collect()
    assert len(got) == len(want) > 100
    assert {r["guid"]: (number(r["alert_date"]), number(r["expiry_date"]), r["country"]) for r in got} == want


def test_suggestions_are_followed_without_python(spark):
    """What batch 0 kept of ``a`` brings no alert, as batch 1 settled it before its day was over."""
    version = lambda day, ignored, expiry: (day, day, "f", 0, ignored, expiry, "DE", "s", "h", "r")
    rows = [("a", 0, 1, None, *version(1, True, 9)), ("a", 1, 4, None, *version(4, False, 9)), ("a", 2, 5, None, *version(5, True, 8)), ("b", 0, 1, None, *version(1, True, 7))]
    schema = ("guid string, batch int, at int, alert_day int, recency long, day int, file string, row long, ignored boolean, expiry int, "
              "country string, sugg_name string, hcp_id string, rep_id string")
    found = expiry_alerts._follow(spark.createDataFrame(rows, schema), 2, 6, 3)
    assert sorted((r.guid, r.at, r.alert_day) for r in found.collect()) == [("a", 5, 5), ("b", 1, 4)]
    assert "Pandas" not in found._jdf.queryExecution().executedPlan().toString()
