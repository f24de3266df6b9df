"""Setting rows aside that would break the warehouse's checks.

A row is set aside for the first reason that applies:

* ``missing_value``: a column that every model needs is NULL after staging;
* ``orphan``: it refers to a user, session, item or category of which no row is kept;
* ``repeated_key``: another kept row has its key; one of them stays, the same in every run.

Tables are judged in an order in which every table follows the ones that it refers to, so a row set aside takes the rows
that need it along. Nothing is repaired or dropped: kept rows and rows set aside add up to the input.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.expressions import blank_to_null
from starmart.operators.events import copy_order
from starmart.sources.schemas import ALL_TABLES

KEPT = "kept"


@dataclass(frozen=True)
class Rule:
    table: str
    needed: tuple[str, ...] = ()
    parents: tuple[tuple[str, str], ...] = ()  # (column, table whose key it is)


RULES = (
    Rule("users"),
    Rule("content", ("content_type",)),
    Rule("categories", ("category_level",)),
    Rule("sessions", ("session_id",), (("user_id", "users"),)),
    Rule("user_content_events", ("session_id",), (("user_id", "users"), ("session_id", "sessions"), ("content_id", "content"))),
    Rule("content_category", (), (("content_id", "content"), ("category_id", "categories"))),
)


def judge(rows: DataFrame, rule: Rule, kept: dict[str, DataFrame]) -> DataFrame:
    """Adds ``reason`` to the landed rows of one table: a reason to set the row aside, or "kept"."""
    spec = ALL_TABLES[rule.table]
    reason = F.lit(None).cast("string")
    for column in rule.needed:
        reason = F.when(blank_to_null(column).isNull(), "missing_value").otherwise(reason)
    judged = rows.withColumn("reason", reason)
    for column, parent in rule.parents:
        keys = kept[parent].select(F.col(ALL_TABLES[parent].primary_key).alias("_key"), F.lit(True).alias("_known"))
        judged = judged.join(keys, judged[column] == keys["_key"], "left").withColumn(
            "reason", F.coalesce("reason", F.when(F.col("_known").isNull(), "orphan"))
        ).drop("_key", "_known")
    if spec.primary_key:
        # Rows that are out already are spread over partitions instead of meeting under a shared key.
        out = F.when(F.col("reason").isNotNull(), F.xxhash64(*spec.column_names))
        order = copy_order() if rule.table == "user_content_events" else [F.col(c).asc_nulls_last() for c in spec.column_names]
        place = F.row_number().over(Window.partitionBy(spec.primary_key, out).orderBy(*order))
        judged = judged.withColumn("reason", F.coalesce("reason", F.when(place > 1, "repeated_key")))
    return judged.withColumn("reason", F.coalesce("reason", F.lit(KEPT)))


def judge_all(raw: Callable[[str], DataFrame], store: Callable[[str, DataFrame], DataFrame]) -> None:
    """Judges all six tables. ``store`` keeps one judged table and returns its kept rows, which later tables refer to."""
    kept: dict[str, DataFrame] = {}
    for rule in RULES:
        kept[rule.table] = store(rule.table, judge(raw(rule.table), rule, kept))
