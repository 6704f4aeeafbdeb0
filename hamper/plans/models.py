"""Learned scores and forecasts, trained and applied with Spark ML on the cluster.

Every model reads features computed with DataFrame aggregations over the full
tables; training uses Spark ML's distributed optimisers (no data is collected).
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hamper.functions.calendar import day_of_week_sun0, ntz_literal, seconds_between
from hamper.functions.money import MONEY_SUM
from hamper.functions.text import norm_tag
from hamper.operators.ranking import global_row_number
from hamper.plans.commerce import RFM_AS_OF
from hamper.plans.summary import conformed_inputs, monthly_sales_summary
from hamper.plans.web import session_pageview_stats
from hamper.sources.tables import read_table
from hamper.sources.workspace import new_run_dir, stored

TRAIN_CUTOFF = dt.datetime(2024, 7, 1)


def saved(model: PipelineModel, spark: SparkSession, label: str) -> PipelineModel:
    """Save a fitted model under a fresh run folder and load it back.

    The stored model is what a scheduled scoring job would load; it also drops
    the in-memory training summary, which holds a session reference that
    cannot be shipped to executors once the session has used observed metrics.
    """
    path = f"{new_run_dir(spark, label)}/model"
    model.write().save(path)
    return PipelineModel.load(path)


def _classifier(categorical: list[str], numeric: list[str], label: str) -> Pipeline:
    idx = StringIndexer(inputCols=categorical, outputCols=[f"{c}_idx" for c in categorical], handleInvalid="keep")
    ohe = OneHotEncoder(inputCols=[f"{c}_idx" for c in categorical], outputCols=[f"{c}_vec" for c in categorical],
                        handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[f"{c}_vec" for c in categorical] + numeric, outputCol="features",
                                handleInvalid="keep")
    lr = LogisticRegression(featuresCol="features", labelCol=label, maxIter=100, regParam=0.01)
    return Pipeline(stages=[idx, ohe, assembler, lr])


def landing_page_key(url: F.Column) -> F.Column:
    """Landing URL without query string or trailing slash, lower-cased (spelling variants merge)."""
    path = F.regexp_replace(F.lower(F.split(url, r"\?").getItem(0)), "/+$", "")
    return F.when(path == "", F.lit("/")).otherwise(path)


def session_features(sessions: DataFrame, pageviews: DataFrame, orders: DataFrame) -> DataFrame:
    """What is known when a session starts, plus the label (did it lead to an order)."""
    landing = session_pageview_stats(pageviews).select("website_session_id", "landing_page")
    converted = (orders.where(F.col("website_session_id").isNotNull()).select("website_session_id").distinct()
                 .withColumn("converted", F.lit(1.0)))
    return (sessions.join(landing, "website_session_id", "left").join(converted, "website_session_id", "left")
            .select("website_session_id", "created_at",
                    norm_tag("utm_source", "direct").alias("source"),
                    norm_tag("utm_campaign", "(none)").alias("campaign"),
                    norm_tag("utm_content", "(none)").alias("content"),
                    norm_tag("device_type", "unknown").alias("device"),
                    F.coalesce(landing_page_key(F.col("landing_page")), F.lit("(none)")).alias("landing"),
                    F.col("is_repeat_session").cast("double").alias("repeat"),
                    F.col("user_id").isNotNull().cast("double").alias("known_user"),
                    F.hour("created_at").cast("string").alias("hour"),
                    day_of_week_sun0("created_at").cast("string").alias("weekday"),
                    F.coalesce("converted", F.lit(0.0)).alias("label")))


def session_conversion_model(sessions: DataFrame, pageviews: DataFrame, orders: DataFrame,
                             cutoff: dt.datetime = TRAIN_CUTOFF) -> DataFrame:
    """Train on sessions before `cutoff`, return (website_session_id, conversion_probability) after it."""
    feats = stored(session_features(sessions, pageviews, orders), "session_features")
    train = feats.where(F.col("created_at") < ntz_literal(cutoff))
    score = feats.where(F.col("created_at") >= ntz_literal(cutoff))
    model = saved(_classifier(["source", "campaign", "content", "device", "landing", "hour", "weekday"],
                               ["repeat", "known_user"], "label").fit(train), sessions.sparkSession, "conversion_model")
    return model.transform(score).select("website_session_id",
                                         vector_to_array("probability")[1].alias("conversion_probability"))


def session_conversion_labels(sessions: DataFrame, pageviews: DataFrame, orders: DataFrame,
                              cutoff: dt.datetime = TRAIN_CUTOFF) -> DataFrame:
    return session_features(sessions, pageviews, orders).where(F.col("created_at") >= ntz_literal(cutoff)) \
        .select("website_session_id", "label")


def customer_behaviour(orders: DataFrame, as_of: dt.datetime = RFM_AS_OF) -> DataFrame:
    base = orders.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.max("created_at").alias("_last"), F.count_distinct("order_id").alias("frequency"),
        F.coalesce(F.sum("price_usd"), F.lit(0)).cast(MONEY_SUM).alias("monetary_usd"))
    recency = F.floor(seconds_between(ntz_literal(as_of), "_last") / 86400.0).cast("int")
    return base.select("user_id", recency.alias("recency_days"), "frequency", "monetary_usd")


def customer_segments(orders: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """K-means on standardised log recency, frequency and spend; segment 0..k-1."""
    feats = stored(customer_behaviour(orders).select(
        "*", F.log1p("recency_days").alias("_r"), F.log1p("frequency").alias("_f"),
        F.log1p(F.col("monetary_usd").cast("double")).alias("_m")), "customer_features")
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=["_r", "_f", "_m"], outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
        KMeans(featuresCol="features", predictionCol="segment", k=k, seed=seed)])
    model = saved(pipe.fit(feats), orders.sparkSession, "segment_model")
    return model.transform(feats).select("user_id", F.col("segment").cast("int").alias("segment"),
                                         "recency_days", "frequency", "monetary_usd")


def product_recommendations(orders: DataFrame, items: DataFrame, products: DataFrame, n: int = 3,
                            seed: int = 7) -> DataFrame:
    """Top `n` catalogue products per buyer that they have not bought (implicit-feedback ALS).

    The learner takes 32-bit ids only, so buyers and products are numbered first.
    """
    bought = stored(
        items.select("order_id", "product_id").join(orders.select("order_id", "user_id"), "order_id")
        .where(F.col("user_id").isNotNull())
        .join(products.select("product_id").distinct(), "product_id", "left_semi")
        .groupBy("user_id", "product_id").agg(F.count(F.lit(1)).cast("float").alias("purchases")), "purchases")
    users = global_row_number(bought.select("user_id").distinct(), [F.col("user_id")], "user")
    catalogue = global_row_number(bought.select("product_id").distinct(), [F.col("product_id")], "product")
    als = ALS(userCol="user", itemCol="product", ratingCol="purchases", implicitPrefs=True, rank=8,
              maxIter=10, regParam=0.1, seed=seed, coldStartStrategy="drop")
    model = als.fit(bought.join(users, "user_id").join(catalogue, "product_id").select("user", "product", "purchases"))
    # The best n + (most products anyone bought) always include n that a buyer has not bought, if there are any.
    most = bought.groupBy("user_id").count().agg(F.coalesce(F.max("count"), F.lit(0))).first()[0]
    recs = model.recommendForAllUsers(n + most).select("user", F.inline("recommendations"))
    candidates = (recs.join(users, "user").join(catalogue, "product")
                  .select("user_id", "product_id", F.col("rating").cast("double").alias("score")))
    fresh = candidates.join(bought.select("user_id", "product_id"), ["user_id", "product_id"], "left_anti")
    w = Window.partitionBy("user_id").orderBy(F.desc("score"), F.asc("product_id"))
    return (fresh.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= n)
            .select("user_id", "rank", "product_id", "score"))


def refund_features(items: DataFrame, refunds: DataFrame, orders: DataFrame, sessions: DataFrame) -> DataFrame:
    lines = items.dropDuplicates(["order_item_id"])
    refunded = refunds.select("order_item_id").distinct().withColumn("label", F.lit(1.0))
    typical = lines.groupBy("product_id").agg(F.expr("percentile_approx(price_usd, 0.5)").alias("_typical"))
    o = orders.select("order_id", F.col("created_at").alias("order_at"), "website_session_id",
                      "items_purchased")
    s = sessions.select("website_session_id", norm_tag("utm_source", "direct").alias("source"),
                        norm_tag("device_type", "unknown").alias("device"),
                        F.col("is_repeat_session").cast("double").alias("repeat"))
    return (lines.join(refunded, "order_item_id", "left").join(typical, "product_id", "left")
            .join(o, "order_id", "left").join(s, "website_session_id", "left")
            .select("order_item_id", "order_at",
                    F.col("product_id").cast("string").alias("product"),
                    F.coalesce("source", F.lit("(none)")).alias("source"),
                    F.coalesce("device", F.lit("(none)")).alias("device"),
                    F.coalesce(F.col("is_primary_item").cast("string"), F.lit("(null)")).alias("primary"),
                    F.coalesce(F.col("price_usd").cast("double"), F.lit(0.0)).alias("price"),
                    F.coalesce((F.col("price_usd") / F.col("_typical")).cast("double"), F.lit(1.0)).alias("price_ratio"),
                    F.coalesce(F.col("items_purchased").cast("double"), F.lit(1.0)).alias("basket"),
                    F.coalesce("repeat", F.lit(0.0)).alias("repeat"),
                    F.coalesce("label", F.lit(0.0)).alias("label")))


def refund_risk_scores(items: DataFrame, refunds: DataFrame, orders: DataFrame, sessions: DataFrame,
                       cutoff: dt.datetime = TRAIN_CUTOFF) -> DataFrame:
    """Train on lines of orders placed before `cutoff`; score every distinct line."""
    feats = stored(refund_features(items, refunds, orders, sessions), "refund_features")
    train = feats.where(F.col("order_at") < ntz_literal(cutoff))
    model = saved(_classifier(["product", "source", "device", "primary"], ["price", "price_ratio", "basket", "repeat"],
                               "label").fit(train), items.sparkSession, "refund_risk_model")
    return model.transform(feats).select("order_item_id",
                                         vector_to_array("probability")[1].alias("refund_risk"))


def monthly_revenue_forecast(summary: DataFrame, horizon: int = 6) -> DataFrame:
    """Per product name, a least-squares trend over its monthly revenue, projected `horizon` months on.

    Months without sales after a name's first one count as zero revenue.
    The fit is closed-form from per-name sums (n, sum x, sum y, sum xy, sum x^2),
    so it is one aggregation however long the history. Forecasts are floored at 0.
    """
    first_month, last_month = summary.agg(F.min("month"), F.max("month")).first()
    hist = summary.where(F.col("total_revenue").isNotNull()).select(
        "*", F.lit(first_month).alias("m0"), F.lit(last_month).alias("m1"))
    x = F.months_between("month", "m0").cast("double")
    y = F.col("total_revenue").cast("double")
    last = F.months_between("m1", "m0").cast("double")
    squares = lambda k: k * (k + 1) * (2 * k + 1) / 6  # 1 + 4 + ... + k squared
    fit = (hist.groupBy("product_name", "m0", "m1").agg(F.min(x).alias("x0"), F.sum(y).alias("sy"), F.sum(x * y).alias("sxy"))
           .withColumn("n", last - F.col("x0") + 1)
           .withColumn("sx", (F.col("x0") + last) * F.col("n") / 2)
           .withColumn("sxx", squares(last) - squares(F.col("x0") - 1)))
    den = F.col("n") * F.col("sxx") - F.col("sx") * F.col("sx")
    slope = F.when(den != 0, (F.col("n") * F.col("sxy") - F.col("sx") * F.col("sy")) / den).otherwise(F.lit(0.0))
    fit = fit.withColumn("slope", slope).withColumn("intercept", (F.col("sy") - F.col("slope") * F.col("sx")) / F.col("n"))
    ahead = fit.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"))
    month = F.add_months("m1", F.col("step"))
    xf = F.months_between(month, "m0").cast("double")
    value = F.greatest(F.col("intercept") + F.col("slope") * xf, F.lit(0.0))
    return ahead.select("product_name", month.alias("month"), F.col("step").cast("int").alias("months_ahead"),
                        F.round(value, 2).cast(MONEY_SUM).alias("forecast_revenue"),
                        F.col("n").cast("bigint").alias("history_months"))


# -- runners over a folder of raw tables ------------------------------------

def _t(spark, d, name):
    return read_table(spark, d, name)


def run_session_conversion_model(spark: SparkSession, source_dir: str) -> DataFrame:
    return session_conversion_model(_t(spark, source_dir, "website_sessions"),
                                    _t(spark, source_dir, "website_pageviews"), _t(spark, source_dir, "shop_orders"))


def run_customer_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    return customer_segments(_t(spark, source_dir, "shop_orders"))


def run_product_recommendations(spark: SparkSession, source_dir: str) -> DataFrame:
    return product_recommendations(_t(spark, source_dir, "shop_orders"), _t(spark, source_dir, "order_items"),
                                   _t(spark, source_dir, "products"))


def run_refund_risk_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    return refund_risk_scores(_t(spark, source_dir, "order_items"), _t(spark, source_dir, "order_item_refunds"),
                              _t(spark, source_dir, "shop_orders"), _t(spark, source_dir, "website_sessions"))


def run_monthly_revenue_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    return monthly_revenue_forecast(monthly_sales_summary(*conformed_inputs(spark, source_dir)))
