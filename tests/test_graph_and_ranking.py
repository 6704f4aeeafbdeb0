"""Graph operators, ranking and order statistics against brute-force computations."""

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from frames import diff_rows, duckdb_rows, spark_rows
from hamper.operators.graph import connected_components, page_rank
from hamper.operators.ranking import exact_quantiles, global_row_number
from hamper.plans.commerce import CUSTOMER_RFM_SCORES_SQL, run_customer_rfm_scores
from hamper.plans.graphs import customer_identity_resolution, employee_reporting_chain, site_page_rank
from hamper.plans.models import monthly_revenue_forecast
from hamper.plans.web import PAGE_TRANSITION_COUNTS_SQL
from hamper.sources.tables import read_table


def test_page_rank_matches_dense_solution(spark, data_dir):
    source = f"{data_dir}/sf0.001"
    got = {r[0]: r[1] for r in spark_rows(site_page_rank(read_table(spark, source, "website_pageviews")))}
    edges = duckdb_rows(PAGE_TRANSITION_COUNTS_SQL, source)
    nodes = sorted({e[0] for e in edges} | {e[1] for e in edges})
    ix = {u: i for i, u in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for a, b, w in edges:
        m[ix[b], ix[a]] += w
    out = m.sum(axis=0)
    dangling = out == 0
    p = np.divide(m, out, where=~dangling, out=np.zeros_like(m))
    # Solve r = 0.15/N + 0.85 (P r + D/N) exactly.
    a = np.eye(n) - 0.85 * (p + np.outer(np.ones(n), dangling.astype(float)) / n)
    r = np.linalg.solve(a, np.full(n, 0.15 / n))
    assert set(got) == set(nodes)
    assert abs(sum(got.values()) - 1) < 1e-9
    for u in nodes:
        assert abs(got[u] - r[ix[u]]) <= 1e-6 * r[ix[u]]


def test_identity_groups_are_transitive(spark):
    # Made-up accounts for the test: 1-2 share an e-mail, 2-3 a billing address, 4 alone, 5 has nulls.
    rows = [(1, " Ann@X.com", "1 Elm St", "00501"), (2, "ann@x.com ", "9 Oak Rd", "12345"),
            (3, "c@y.com", "9 OAK RD ", "12345"), (4, "d@z.com", "1 Elm St", "99999"),
            (5, None, None, "12345"), (6, None, None, None)]
    users = spark.createDataFrame(rows, "user_id bigint, email string, billing_street_address string, "
                                        "billing_postal_code string")
    got = sorted(spark_rows(customer_identity_resolution(users)))
    assert got == [(1, 1, 3), (2, 1, 3), (3, 1, 3), (4, 4, 1), (5, 5, 1), (6, 6, 1)]


def test_reporting_chain_with_broken_links(spark):
    rows = [(1, None), (2, 1), (3, 2), (4, 3), (5, 77), (6, 7), (7, 6), (8, 8)]
    emp = spark.createDataFrame(rows, "employee_id bigint, manager_id bigint")
    got = {r[0]: (r[1], r[2], None if r[3] is None else list(r[3])) for r in
           employee_reporting_chain(emp).collect()}
    assert got[1] == (0, 1, [])
    assert got[4] == (3, 1, [3, 2, 1])
    assert got[5] == (None, None, None)      # manager missing
    assert got[6] == (None, None, None)      # cycle
    assert got[8] == (None, None, None)      # own manager


def test_global_row_number_is_a_total_order(spark):
    random.seed(3)
    vals = [(i, random.randint(0, 5)) for i in range(2000)]
    df = spark.createDataFrame(vals, "id bigint, v int")
    got = global_row_number(df, [F.col("v").desc(), F.col("id").asc()], "rn", partitions=7, total_name="n")
    rows = got.collect()
    expected = {k: i + 1 for i, k in enumerate(i for i, _ in sorted(vals, key=lambda t: (-t[1], t[0])))}
    assert all(r["rn"] == expected[r["id"]] and r["n"] == 2000 for r in rows)


def test_global_row_number_counts_each_number_once_on_sampled_partitions(spark):
    df = spark.range(400_000).select("id", (F.col("id") * 7919 % 1000).alias("v"), F.repeat(F.lit("x"), 40).alias("more"))
    got = global_row_number(df, [F.col("v").asc(), F.col("id").asc()], "rn", partitions=8)
    lowest, highest, distinct = got.agg(F.min("rn"), F.max("rn"), F.count_distinct("rn")).first()
    assert (lowest, highest, distinct) == (1, 400_000, 400_000)


def test_rfm_scores_equal_a_plain_window_ranking_on_many_customers(spark, data_dir):
    source = f"{data_dir}/sf0.1"
    got = spark_rows(run_customer_rfm_scores(spark, source))
    assert diff_rows(got, duckdb_rows(CUSTOMER_RFM_SCORES_SQL, source)) is None


def test_a_long_chain_is_one_component(spark):
    chain = [0, *range(2, 1000), 1]  # low ids at both ends
    edges = spark.createDataFrame([*zip(chain, chain[1:]), (5000, 5000)], "src bigint, dst bigint")
    got = {r["id"]: r["component"] for r in connected_components(spark.range(1001), edges).collect()}
    assert got == {**dict.fromkeys(range(1000), 0), 1000: 1000}


def test_page_rank_of_no_edges_is_empty(spark):
    assert page_rank(spark.createDataFrame([], "src string, dst string, weight bigint")).count() == 0


@pytest.mark.parametrize("n", [1, 2, 7, 1000, 5000])
def test_exact_quantiles_nearest_rank(spark, n):
    random.seed(n)
    vals = [(g, random.random() * 100) for g in (0, 1, None) for _ in range(n)] + [(9, None)]
    vals += [(2, float(i % 3)) for i in range(n)]
    df = spark.createDataFrame(vals, "g int, v double")
    got = {r["g"]: (r["n"], r["q50"], r["q90"]) for r in
           exact_quantiles(df, ["g"], "v", {"q50": 0.5, "q90": 0.9}).collect()}
    assert set(got) == {0, 1, 2, None}
    for g in got:
        xs = sorted(v for gg, v in vals if gg == g)
        want = (len(xs), xs[int(np.ceil(0.5 * len(xs))) - 1], xs[int(np.ceil(0.9 * len(xs))) - 1])
        assert got[g] == want


def test_forecast_extends_a_linear_trend(spark):
    import datetime as dt
    rows = [(dt.date(2024, m, 1), "A", float(10 * m)) for m in range(1, 7)]
    df = spark.createDataFrame(rows, "month date, product_name string, total_revenue double") \
        .withColumn("total_revenue", F.col("total_revenue").cast("decimal(38,2)"))
    got = sorted((r["month"], float(r["forecast_revenue"])) for r in monthly_revenue_forecast(df, 2).collect())
    assert got == [(dt.date(2024, 7, 1), 70.0), (dt.date(2024, 8, 1), 80.0)]


def test_forecast_of_a_name_long_unsold_is_near_zero(spark):
    rows = [("once", dt.date(2022, 1, 1), 1000.0)] + [
        ("steady", dt.date(2022 + i // 12, i % 12 + 1, 1), 50.0) for i in range(36)]
    df = spark.createDataFrame(rows, "product_name string, month date, total_revenue double")
    got = {r["product_name"]: float(r["forecast_revenue"]) for r in monthly_revenue_forecast(df, 1).collect()}
    assert got["once"] < 1 and got["steady"] == 50
