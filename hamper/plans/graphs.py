"""Graph-shaped reports: page importance, customer identity groups and the management chain."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hamper.functions.text import norm_key
from hamper.operators.graph import connected_components, page_rank, star_edges
from hamper.plans.web import page_transition_counts
from hamper.sources.tables import read_table


def site_page_rank(pageviews: DataFrame) -> DataFrame:
    edges = page_transition_counts(pageviews).select(
        F.col("from_url").alias("src"), F.col("to_url").alias("dst"), F.col("transitions").alias("weight"))
    return page_rank(edges).select(F.col("node").alias("pageview_url"), F.col("rank").alias("page_rank"))


def customer_identity_resolution(users: DataFrame) -> DataFrame:
    """Accounts linked through a shared e-mail or a shared billing street and postal code, transitively."""
    keyed = users.select("user_id", norm_key("email").alias("email_key"),
                         norm_key("billing_street_address").alias("street_key"),
                         norm_key("billing_postal_code").alias("postal_key"))
    edges = star_edges(keyed, "user_id", ["email_key"]).unionByName(
        star_edges(keyed, "user_id", ["street_key", "postal_key"]))
    comps = connected_components(users.select(F.col("user_id").alias("id")), edges)
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return comps.join(sizes, "component").select(
        F.col("id").alias("user_id"), F.col("component").alias("person_id"), "group_size")


def employee_reporting_chain(employees: DataFrame) -> DataFrame:
    """Managers of each employee, nearest first, up to the head; null when broken or circular.

    Walks one management level per iteration with a join on manager id; a walk
    stops at the head (null manager), at an id that does not exist, or at an id
    already on the chain.
    """
    people = employees.select("employee_id", "manager_id").checkpoint()
    state = people.select("employee_id", F.col("manager_id").alias("_next"),
                          F.array().cast("array<bigint>").alias("chain"), F.lit("walk").alias("_status"))
    while True:
        done = state.where(F.col("_status") != "walk")
        walking = state.where(F.col("_status") == "walk")
        at_head = walking.where(F.col("_next").isNull()).withColumn("_status", F.lit("ok"))
        stepping = walking.where(F.col("_next").isNotNull())
        looped = stepping.where(F.array_contains("chain", F.col("_next")) | (F.col("_next") == F.col("employee_id")))
        onward = stepping.where(~(F.array_contains("chain", F.col("_next")) | (F.col("_next") == F.col("employee_id"))))
        found = onward.join(people.select(F.col("employee_id").alias("_next"), F.col("manager_id").alias("_mgr")),
                            "_next")
        missing = onward.join(people.select(F.col("employee_id").alias("_next")), "_next", "left_anti")
        advanced = found.select("employee_id", F.col("_mgr").alias("_next"),
                                F.concat("chain", F.array("_next")).alias("chain"), F.lit("walk").alias("_status"))
        state = (done.unionByName(at_head)
                 .unionByName(looped.withColumn("_status", F.lit("bad")))
                 .unionByName(missing.select("employee_id", "_next", "chain", F.lit("bad").alias("_status")))
                 .unionByName(advanced)).checkpoint()
        if state.where(F.col("_status") == "walk").isEmpty():
            break
    ok = F.col("_status") == "ok"
    return state.select(
        "employee_id",
        F.when(ok, F.size("chain")).cast("int").alias("depth"),
        F.when(ok, F.coalesce(F.try_element_at("chain", F.lit(-1)), F.col("employee_id"))).alias("top_manager_id"),
        F.when(ok, F.col("chain")).alias("chain"))


def run_site_page_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    return site_page_rank(read_table(spark, source_dir, "website_pageviews"))


def run_customer_identity_resolution(spark: SparkSession, source_dir: str) -> DataFrame:
    return customer_identity_resolution(read_table(spark, source_dir, "shop_users"))


def run_employee_reporting_chain(spark: SparkSession, source_dir: str) -> DataFrame:
    return employee_reporting_chain(read_table(spark, source_dir, "employees"))


# Reference SQL (DuckDB dialect) over the raw tables, for tests. The identity query links
# every pair of accounts sharing a key and takes the transitive closure, which is fine
# for test-sized tables.
_NORM = "lower(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'))"
CUSTOMER_IDENTITY_RESOLUTION_SQL = f"""
WITH RECURSIVE u AS (
  SELECT user_id, {_NORM.format(c='email')} AS e, {_NORM.format(c='billing_street_address')} AS s,
         {_NORM.format(c='billing_postal_code')} AS p FROM shop_users),
edges AS (SELECT a.user_id AS x, b.user_id AS y FROM u a JOIN u b ON a.e = b.e
          UNION SELECT a.user_id, b.user_id FROM u a JOIN u b ON a.s = b.s AND a.p = b.p),
reach(x, y) AS (SELECT user_id, user_id FROM u UNION SELECT r.x, e.y FROM reach r JOIN edges e ON r.y = e.x),
person AS (SELECT x AS user_id, MIN(y) AS person_id FROM reach GROUP BY 1)
SELECT user_id, person_id, COUNT(*) OVER (PARTITION BY person_id) AS group_size FROM person
"""
EMPLOYEE_REPORTING_CHAIN_SQL = """
WITH RECURSIVE walk(employee_id, nxt, chain, status) AS (
  SELECT employee_id, manager_id, CAST([] AS BIGINT[]),
         CASE WHEN manager_id IS NULL THEN 'ok' ELSE 'walk' END FROM employees
  UNION ALL
  SELECT w.employee_id, e.manager_id, list_append(w.chain, w.nxt),
         CASE WHEN list_contains(w.chain, w.nxt) OR w.nxt = w.employee_id THEN 'bad'
              WHEN e.employee_id IS NULL THEN 'bad'
              WHEN e.manager_id IS NULL THEN 'ok' ELSE 'walk' END
  FROM walk w LEFT JOIN employees e ON e.employee_id = w.nxt WHERE w.status = 'walk')
SELECT employee_id,
       CASE WHEN status = 'ok' THEN CAST(len(chain) AS INTEGER) END AS depth,
       CASE WHEN status = 'ok' THEN COALESCE(chain[-1], employee_id) END AS top_manager_id,
       CASE WHEN status = 'ok' THEN chain END AS chain
FROM walk WHERE status <> 'walk'
"""
