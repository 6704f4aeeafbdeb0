"""Derived keys used to lay out tables so that scoped reads can skip data."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Width of the order-id ranges that order lines are grouped by on storage.
ORDER_BUCKET_WIDTH = 10_000


def order_bucket(order_id: Column | str = "order_id", width: int = ORDER_BUCKET_WIDTH) -> Column:
    """The order-id range an order (or its lines) belongs to."""
    c = F.col(order_id) if isinstance(order_id, str) else order_id
    return F.floor(c / F.lit(width)).cast("bigint")
