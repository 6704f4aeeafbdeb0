"""Star-schema build: staging views, mart tables, then the fact key tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hamper.operators.quality import not_null_failures, unique_failures
from hamper.plans.marts import dim_customers, dim_date, dim_products, fct_order_items
from hamper.plans.staging import create_staging_views
from hamper.sources.catalog import create_schema

TEST_SCHEMA = T.StructType([T.StructField("test_name", T.StringType()),
                            T.StructField("failures", T.LongType()),
                            T.StructField("status", T.StringType())])


def build_star_schema(spark: SparkSession, source_dir: str, schema: str, location: str | None = None) -> DataFrame:
    """Create the staging views and replace the four mart tables in `schema`; test the fact key.

    The views read the raw tables of `source_dir`. Returns one row per test; a failing test
    reports, it does not undo the build.
    """
    create_schema(spark, schema, location)
    create_staging_views(spark, source_dir, schema)
    staged = lambda name: spark.table(f"{schema}.{name}")
    marts = {
        "dim_customers": dim_customers(staged("stg_customers")),
        "dim_products": dim_products(staged("stg_products")),
        "dim_date": dim_date(spark),
        "fct_order_items": fct_order_items(staged("stg_order_items"), staged("stg_orders")),
    }
    for name, df in marts.items():
        df.write.mode("overwrite").format("parquet").saveAsTable(f"{schema}.{name}")
    fact = spark.table(f"{schema}.fct_order_items")
    tests = {
        "unique_fct_order_items_order_item_id": unique_failures(fact, "order_item_id"),
        "not_null_fct_order_items_order_item_id": not_null_failures(fact, "order_item_id"),
    }
    counts = [df.agg(F.lit(name).alias("test_name"), F.count(F.lit(1)).alias("failures"))
              for name, df in tests.items()]
    out = counts[0].unionByName(counts[1])
    return out.withColumn("status", F.when(F.col("failures") == 0, "pass").otherwise("fail"))
