"""Table contracts: required columns, renames and defaults for absent columns.

Conforming is one ``select`` per table: every source column is kept in source
order under its (possibly renamed) name, and a default column is appended only
when the column is absent, so nulls in an existing column are never filled.
Names are case-sensitive. Checks read only the schema, never the rows.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class ContractError(RuntimeError):
    """Base class of ingest contract violations."""


class EmptySourceError(ContractError):
    def __init__(self, table: str):
        super().__init__(f"source table '{table}' has no rows")
        self.table = table


class SchemaDriftError(ContractError):
    def __init__(self, table: str, missing: list[str]):
        super().__init__(f"table '{table}' is missing required columns: {', '.join(missing)}")
        self.table = table
        self.missing = missing


class DuplicateColumnError(ContractError):
    def __init__(self, table: str, names: list[str]):
        super().__init__(f"table '{table}' would carry duplicate column names: {', '.join(names)}")
        self.table = table
        self.names = names


@dataclass(frozen=True)
class Default:
    value: object
    type: str


@dataclass(frozen=True)
class TableContract:
    table: str
    required: tuple[str, ...]
    renames: dict[str, str] = field(default_factory=dict)
    defaults: dict[str, Default] = field(default_factory=dict)


# The ingest contracts: what the monthly summary needs from each table.
ORDERS_CONTRACT = TableContract(
    table="orders",
    required=("order_id", "customer_id", "order_date", "status"),
    renames={"user_id": "customer_id", "created_at": "order_date"},
    defaults={"status": Default("completed", "string")},
)
ORDER_ITEMS_CONTRACT = TableContract(
    table="order_items",
    required=("order_item_id", "order_id", "product_id", "quantity", "price_usd"),
    defaults={"quantity": Default(1, "int")},
)
PRODUCTS_CONTRACT = TableContract(
    table="products",
    required=("product_id", "product_name", "category_id"),
    defaults={"category_id": Default(None, "int")},
)
INGEST_CONTRACTS = (ORDERS_CONTRACT, ORDER_ITEMS_CONTRACT, PRODUCTS_CONTRACT)

# Physical raw table read for each contract's logical table.
CONTRACT_SOURCES = {"orders": "shop_orders", "order_items": "order_items", "products": "products"}


def _duplicates(names: list[str]) -> list[str]:
    seen: set[str] = set()
    dups: list[str] = []
    for n in names:
        if n in seen and n not in dups:
            dups.append(n)
        seen.add(n)
    return dups


def conformed_columns(columns: list[str], contract: TableContract) -> list[str]:
    """Output names after renames and defaults; raises on a duplicate or drift."""
    renamed = [contract.renames.get(c, c) for c in columns]
    dups = _duplicates(renamed)
    if dups:
        raise DuplicateColumnError(contract.table, dups)
    out = renamed + [c for c in contract.defaults if c not in renamed]
    missing = [r for r in contract.required if r not in out]
    if missing:
        raise SchemaDriftError(contract.table, missing)
    return out


def conform(df: DataFrame, contract: TableContract) -> DataFrame:
    """Rename, append absent defaults and check the required columns, in one select."""
    conformed_columns(df.columns, contract)
    renamed = [contract.renames.get(c, c) for c in df.columns]
    cols = [F.col(f"`{c}`").alias(n) for c, n in zip(df.columns, renamed)]
    cols += [F.lit(d.value).cast(d.type).alias(c)
             for c, d in contract.defaults.items() if c not in renamed]
    return df.select(*cols)


def require_rows(df: DataFrame, table: str) -> None:
    """Refuse an empty source (reads at most one row)."""
    if df.isEmpty():
        raise EmptySourceError(table)


DRIFT_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("required_column", T.StringType()),
    T.StructField("source_column", T.StringType()),
    T.StructField("status", T.StringType()),
])


def drift_rows(columns: list[str], contract: TableContract) -> list[tuple]:
    """How each required column is satisfied: present, renamed, defaulted or missing."""
    inverse = {new: old for old, new in contract.renames.items() if old in columns}
    rows = []
    for req in contract.required:
        if req in inverse:
            rows.append((contract.table, req, inverse[req], "renamed"))
        elif req in columns:
            rows.append((contract.table, req, req, "present"))
        elif req in contract.defaults:
            rows.append((contract.table, req, None, "defaulted"))
        else:
            rows.append((contract.table, req, None, "missing"))
    return rows


def schema_drift_report(spark: SparkSession, sources: dict[str, DataFrame],
                        contracts=INGEST_CONTRACTS) -> DataFrame:
    """One row per (table, required column) from the sources' schemas only."""
    rows = []
    for contract in contracts:
        rows += drift_rows(sources[contract.table].columns, contract)
    return spark.createDataFrame(rows, DRIFT_SCHEMA)


def ascii_upper(name: str) -> str:
    """Upper-case ASCII letters only; other characters stay."""
    return "".join(chr(ord(ch) - 32) if "a" <= ch <= "z" else ch for ch in name)


def uppercase_columns(df: DataFrame, table: str) -> DataFrame:
    """All column names upper-cased; raises when two would coincide."""
    upper = [ascii_upper(c) for c in df.columns]
    dups = _duplicates(upper)
    if dups:
        raise DuplicateColumnError(table, dups)
    return df.select(*[F.col(f"`{c}`").alias(u) for c, u in zip(df.columns, upper)])


IDENTIFIER_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("column_position", T.IntegerType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("source_column_name", T.StringType()),
])


def uppercase_identifiers(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """Warehouse names of every raw table and column, from the schemas."""
    rows = []
    for name, df in tables.items():
        uppercase_columns(df, name)
        rows += [(ascii_upper(name), i + 1, ascii_upper(c), c) for i, c in enumerate(df.columns)]
    return spark.createDataFrame(rows, IDENTIFIER_SCHEMA)
