"""Text normalisation for dirty source values (tags, device types, e-mails)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove surrounding white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def norm_key(c: Column | str) -> Column:
    """Trimmed and lower-cased; null stays null."""
    return F.lower(strip_ws(c))


def norm_tag(c: Column | str, default: str) -> Column:
    """Trimmed, lower-cased tag, with `default` for null."""
    return F.coalesce(norm_key(c), F.lit(default))
