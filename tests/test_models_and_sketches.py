"""Approximate reports meet their error bounds; learned scores beat their quality floors."""

import math

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from frames import duckdb_rows
from hamper.plans import models, sketches
from hamper.sources.tables import read_table


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def source(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_distinct_visitors_within_five_percent(spark, source):
    got = {r[0]: (r[1], r[2]) for r in
           sketches.approx_distinct_visitors_monthly(read_table(spark, source, "website_sessions")).collect()}
    exact = duckdb_rows("""SELECT CAST(date_trunc('month', created_at) AS DATE), COUNT(*), COUNT(DISTINCT user_id)
                           FROM website_sessions GROUP BY 1""", source)
    assert len(got) == len(exact)
    for month, sessions, visitors in exact:
        assert got[month][0] == sessions
        assert abs(got[month][1] - visitors) <= 0.05 * visitors


def test_order_value_quantiles_within_one_percent_of_rank(spark, source):
    got = {r[0]: r for r in sketches.approx_order_value_quantiles(read_table(spark, source, "shop_orders")).collect()}
    values = duckdb_rows("""SELECT CAST(date_trunc('month', created_at) AS DATE), CAST(price_usd AS DOUBLE)
                            FROM shop_orders WHERE price_usd IS NOT NULL""", source)
    by_month = {}
    for m, v in values:
        by_month.setdefault(m, []).append(v)
    for m, vs in by_month.items():
        row = got[m]
        assert row["orders"] == len(vs)
        n = len(vs)
        for q, col in ((0.5, "p50_usd"), (0.9, "p90_usd"), (0.99, "p99_usd")):
            x = row[col]
            assert x in vs
            assert sum(v <= x for v in vs) >= (q - 0.01) * n
            assert sum(v >= x for v in vs) >= (1 - q - 0.01) * n


def test_top_pages_cover_heavy_urls_only(spark, source):
    got = {r[0]: r[1] for r in sketches.approx_top_pages(read_table(spark, source, "website_pageviews")).collect()}
    counts = dict(duckdb_rows("SELECT pageview_url, COUNT(*) FROM website_pageviews GROUP BY 1", source))
    n = sum(counts.values())
    for url, c in counts.items():
        if c >= 0.01 * n:
            assert url in got
        if c < 0.005 * n:
            assert url not in got
    for url, est in got.items():
        assert abs(est - counts[url]) <= 0.001 * n


def test_session_conversion_auc(spark, data_dir):
    source = f"{data_dir}/sf0.01"
    s, p, o = (read_table(spark, source, t) for t in ("website_sessions", "website_pageviews", "shop_orders"))
    scores = models.session_conversion_model(s, p, o)
    labels = models.session_conversion_labels(s, p, o)
    joined = scores.join(labels, "website_session_id")
    assert scores.count() == labels.count() == joined.count()
    assert joined.where((F.col("conversion_probability") < 0) | (F.col("conversion_probability") > 1)).count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="conversion_probability", labelCol="label").evaluate(joined)
    assert auc >= 0.75


def test_refund_risk_scores_every_line_once(spark, data_dir):
    source = f"{data_dir}/sf0.001"
    t = {n: read_table(spark, source, n) for n in ("order_items", "order_item_refunds", "shop_orders", "website_sessions")}
    scores = models.refund_risk_scores(t["order_items"], t["order_item_refunds"], t["shop_orders"], t["website_sessions"])
    assert scores.count() == scores.select("order_item_id").distinct().count() == \
        t["order_items"].select("order_item_id").distinct().count()
    assert all(0 <= r[0] <= 1 for r in scores.select("refund_risk").collect())


def test_recommendations_exclude_bought_products(spark, data_dir):
    source = f"{data_dir}/sf0.001"
    orders, items, products = (read_table(spark, source, t) for t in ("shop_orders", "order_items", "products"))
    orders = orders.withColumn("user_id", F.col("user_id") + (1 << 40))  # ids beyond 32 bits
    recs = models.product_recommendations(orders, items, products)
    assert recs.count() > 0
    bought = items.join(orders, "order_id").select("user_id", "product_id").distinct()
    assert recs.join(bought, ["user_id", "product_id"]).count() == 0
    assert recs.groupBy("user_id").count().where("count > 3").count() == 0
    assert recs.join(products.select("product_id"), "product_id", "left_anti").count() == 0


def test_segments_cover_every_buyer(spark, data_dir):
    source = f"{data_dir}/sf0.001"
    orders = read_table(spark, source, "shop_orders")
    seg = models.customer_segments(orders)
    buyers = orders.where("user_id IS NOT NULL").select("user_id").distinct().count()
    assert seg.count() == buyers
    assert {r[0] for r in seg.select("segment").distinct().collect()} <= set(range(4))
    assert not math.isnan(seg.agg(F.avg("monetary_usd")).first()[0])
