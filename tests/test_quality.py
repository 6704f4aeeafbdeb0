"""Data-quality checks pass and fail as documented."""

import datetime as dt

from hamper.operators.quality import constraint_audit, duplicate_row_counts, not_null_failures, unique_failures
from hamper.plans.marts import CALENDAR_DAYS, dim_date


def test_unique_and_not_null(spark):
    df = spark.createDataFrame([(1,), (1,), (2,), (None,), (None,)], "k bigint")
    assert [tuple(r) for r in unique_failures(df, "k").collect()] == [(1, 2)]
    assert not_null_failures(df, "k").count() == 2
    assert unique_failures(df.where("k = 2"), "k").count() == 0


def test_constraint_audit(spark):
    df = spark.createDataFrame([("a", 1, None), ("a", 2, 3), ("b", None, 4)], "m string, p bigint, v bigint")
    row = constraint_audit(df, ["m", "p", "v"], ["m"]).first()
    assert (row["row_count"], row["null_m"], row["null_p"], row["null_v"], row["duplicate_keys"]) == (3, 0, 1, 1, 1)


def test_duplicate_rows_treat_nulls_as_equal(spark):
    df = spark.createDataFrame([(1, None), (1, None), (1, "x"), (1, "X")], "a bigint, b string")
    row = duplicate_row_counts(df, "t").first()
    assert (row["row_count"], row["distinct_rows"], row["repeated_rows"]) == (4, 3, 1)


def test_default_calendar(spark):
    cal = dim_date(spark)
    assert cal.count() == CALENDAR_DAYS == 3653
    stats = cal.agg({"date_day": "min"}).first()[0], cal.agg({"date_day": "max"}).first()[0]
    assert stats == (dt.date(2020, 1, 1), dt.date(2029, 12, 31))
    assert cal.where("is_weekend").count() == 1044
    assert cal.where("month_num = 2 AND day_of_month = 29").count() == 3
    day = cal.where("date_day = DATE'2020-01-05'").first()
    assert (day["month_name"], day["day_of_week_num"], day["day_of_week_name"], day["is_weekend"]) == \
        ("Jan", 0, "Sun", True)
    assert (day["year"], day["quarter"], day["month_num"], day["day_of_month"]) == (2020, 1, 1, 5)
