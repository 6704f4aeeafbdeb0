"""Money arithmetic: decimal sums stay exact and independent of partitioning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"
MONEY_SUM = "decimal(38,2)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money_sum(c: Column | str) -> Column:
    """Exact sum as decimal(38,2); nulls add nothing, null when all are null."""
    return F.sum(_col(c)).cast(MONEY_SUM)


def money_sum_or_zero(c: Column | str) -> Column:
    """Exact sum as decimal(38,2), 0.00 when there is nothing to add."""
    return F.coalesce(F.sum(_col(c)), F.lit(0)).cast(MONEY_SUM)


def ratio(num: Column | str, den: Column | str) -> Column:
    """num / den in double; null when den is null or zero."""
    d = _col(den).cast("double")
    return F.when(d.isNull() | (d == 0), F.lit(None).cast("double")).otherwise(_col(num).cast("double") / d)
