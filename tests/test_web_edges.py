"""Page transitions across hour buckets, with ties, copies and a dominant session."""

import datetime as dt
import random

from frames import diff_rows, spark_rows
from hamper.plans.web import page_transition_counts, session_pageview_stats

SCHEMA = "website_pageview_id bigint, created_at timestamp_ntz, website_session_id bigint, pageview_url string"


def _brute_force(rows):
    seen = {}
    for r in rows:
        seen[r[0]] = r
    by_session = {}
    for pid, ts, sid, url in seen.values():
        by_session.setdefault(sid, []).append((ts, pid, url))
    counts = {}
    for views in by_session.values():
        views.sort()
        for (_, _, a), (_, _, b) in zip(views, views[1:]):
            counts[(a, b)] = counts.get((a, b), 0) + 1
    return [(a, b, n) for (a, b), n in counts.items()]


def test_transitions_match_brute_force(spark):
    random.seed(11)
    base = dt.datetime(2024, 3, 10, 0, 0, 0)
    rows = []
    pid = 0
    for sid, n in ((1, 400), (2, 5), (3, 1), (4, 30)):     # session 1 dominates
        for _ in range(n):
            pid += 1
            ts = base + dt.timedelta(minutes=random.randint(0, 600), seconds=random.choice([0, 0, 30]))
            rows.append((pid, ts, sid, random.choice(["/home", "/products", "/cart", "/product/a"])))
    rows += random.sample(rows, 40)                           # exact copies of some views
    random.shuffle(rows)                                      # arrival order is not time order
    df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    assert diff_rows(spark_rows(page_transition_counts(df)), _brute_force(rows)) is None


def test_landing_page_breaks_ties_by_view_id(spark):
    t = dt.datetime(2024, 1, 1, 10, 0, 0)
    rows = [(5, t, 1, "/b"), (4, t, 1, "/a"), (6, t + dt.timedelta(seconds=1), 1, "/c"), (4, t, 1, "/a")]
    stats = session_pageview_stats(spark.createDataFrame(rows, SCHEMA)).first()
    assert (stats["pageviews"], stats["landing_page"]) == (3, "/a")
