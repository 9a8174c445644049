"""Delivery lags, response times and customer pressure on small tables with known results."""

from __future__ import annotations

import datetime as dt

from uptake.operators import timeliness

FACT = ("country string, sugg_name string, hcp_id string, sugg_posted_date timestamp_ntz, sugg_expiry_date timestamp_ntz, "
        "dismissal_date timestamp_ntz, response_date timestamp_ntz, sugg_completion_date timestamp_ntz, "
        "is_accepted int, is_dismissed int, is_adhered int, is_executed int, is_ignored int")


def day(n, hour=12):
    return None if n is None else dt.datetime(2025, 1, 1, hour) + dt.timedelta(days=n)


def fact(posted, response=None, expiry=None, hcp="h", country="GB", accepted=1):
    return (country, "Call", hcp, day(posted), day(expiry), None, day(response, 1), None, accepted, 0, accepted, 0, 1 - accepted)


def test_response_times_count_whole_days_and_late_actions(spark):
    facts = [fact(0, 1), fact(0, 2, expiry=1), fact(3, 2), fact(0), fact(None, 4), fact(0, 9, country=None), fact(0, accepted=0)]
    rows = timeliness.response_times(spark.createDataFrame(facts, FACT)).collect()
    assert [tuple(r) for r in rows] == [("GB", "Call", 5, 3, 1, 2, 1)]


def test_customer_pressure_counts_the_thirty_days_before_in_all_markets(spark):
    facts = [fact(0), fact(0, country="FR"), fact(30), fact(31), fact(31, hcp="other"), fact(31, hcp=None), fact(None)]
    facts += [fact(60 + i // 6, hcp="busy", accepted=0) for i in range(18)]
    rows = timeliness.customer_pressure(spark.createDataFrame(facts, FACT)).collect()
    got = {(r["country"], r["recent_band"]): (r["total_suggestions"], r["acceptance_rate_total"]) for r in rows}
    assert got == {("FR", 0): (1, 1.0), ("GB", 0): (8, 0.25), ("GB", 1): (1, 1.0), ("GB", 2): (1, 1.0),
                   ("GB", 6): (6, 0.0), ("GB", 10): (6, 0.0)}
