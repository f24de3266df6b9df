"""Declarative data checks and integrity reports.

A check returns its violating rows; no rows means it passes. For the full
suite, NULL counts of all checked columns of a table come from one aggregate,
each uniqueness check is one grouped count and each relationship a join of
grouped counts, and everything is unioned into a single report of one row per
check, which is the only thing brought to the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.sources.schemas import RAW_TABLES


class QualityGateFailed(RuntimeError):
    def __init__(self, failed: list, report_path: str | None = None):
        self.failed = failed
        self.report_path = report_path
        names = ", ".join(f"{r['model']}.{r['column_name']} {r['check_name']}" for r in failed[:10])
        super().__init__(f"{len(failed)} data checks failed: {names}")


# -- single checks ------------------------------------------------------------------


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    return df.where(F.col(column).isNull())


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values seen more than once, with their counts."""
    return df.where(F.col(column).isNotNull()).groupBy(column).count().where(F.col("count") > 1)


def check_relationship(child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows whose non-NULL value has no parent row."""
    keys = parent.select(F.col(field).alias("__key")).distinct()
    return child.where(F.col(column).isNotNull()).join(
        keys, child[column] == keys["__key"], "left_anti"
    )


# -- the declared suite ----------------------------------------------------------------


@dataclass(frozen=True)
class Check:
    model: str
    column: str
    kind: str  # not_null, unique or relationships
    target: str | None = None  # "model.column" for relationships


def _n(model, *cols):
    return [Check(model, c, "not_null") for c in cols]


def _u(model, *cols):
    return [Check(model, c, "unique") for c in cols]


def _r(model, column, target):
    return [Check(model, column, "relationships", target)]


# The warehouse's declared checks: 35 not_null, 14 unique, 15 relationships.
WAREHOUSE_CHECKS: tuple[Check, ...] = tuple(
    _n("stg_users", "user_id", "signup_ts")
    + _u("stg_users", "user_id")
    + _n("stg_content", "content_id", "content_type")
    + _u("stg_content", "content_id")
    + _n("stg_sessions", "session_id", "user_id")
    + _u("stg_sessions", "session_id")
    + _r("stg_sessions", "user_id", "stg_users.user_id")
    + _n("stg_user_content_events", "event_id", "user_id", "session_id", "content_id")
    + _u("stg_user_content_events", "event_id")
    + _r("stg_user_content_events", "user_id", "stg_users.user_id")
    + _r("stg_user_content_events", "session_id", "stg_sessions.session_id")
    + _r("stg_user_content_events", "content_id", "stg_content.content_id")
    + _n("stg_categories", "category_id", "category_level")
    + _u("stg_categories", "category_id")
    + _n("stg_content_category", "content_id", "category_id")
    + _r("stg_content_category", "content_id", "stg_content.content_id")
    + _r("stg_content_category", "category_id", "stg_categories.category_id")
    + _n("user_dim", "user_sk", "user_id", "is_current")
    + _u("user_dim", "user_sk")
    + _n("content_dim", "content_id", "content_type_id")
    + _u("content_dim", "content_id")
    + _r("content_dim", "content_type_id", "content_type_dim.content_type_id")
    + _n("content_type_dim", "content_type_id")
    + _u("content_type_dim", "content_type_id")
    + _n("platform_dim", "platform_id")
    + _u("platform_dim", "platform_id")
    + _n("geo_dim", "geo_id")
    + _u("geo_dim", "geo_id")
    + _n("date_dim", "date_id", "date")
    + _u("date_dim", "date_id", "date")
    + _n("category_dim", "category_id", "category_level")
    + _u("category_dim", "category_id")
    + _n("content_category_bridge", "content_id", "category_id")
    + _r("content_category_bridge", "content_id", "content_dim.content_id")
    + _r("content_category_bridge", "category_id", "category_dim.category_id")
    + _n("category_closure_bridge", "ancestor_category_id", "descendant_category_id")
    + _r("category_closure_bridge", "ancestor_category_id", "category_dim.category_id")
    + _r("category_closure_bridge", "descendant_category_id", "category_dim.category_id")
    + _n("user_content_interaction_fact", "content_session_id", "user_id", "session_id", "content_id", "date_id")
    + _u("user_content_interaction_fact", "content_session_id")
    + _r("user_content_interaction_fact", "user_id", "stg_users.user_id")
    + _r("user_content_interaction_fact", "session_id", "stg_sessions.session_id")
    + _r("user_content_interaction_fact", "content_id", "stg_content.content_id")
    + _r("user_content_interaction_fact", "date_id", "date_dim.date_id")
)

REPORT_SCHEMA = "model string, column_name string, check_name string, target string, failures bigint"


def _null_checks(model: str, df: DataFrame, checks: list) -> DataFrame:
    """All NULL counts of one model from a single scan."""
    counts = df.agg(*[F.count_if(F.col(c.column).isNull()).alias(f"f{i}") for i, c in enumerate(checks)])
    rows = F.array(*[F.struct(F.lit(c.column).alias("column_name"), F.col(f"f{i}").alias("failures")) for i, c in enumerate(checks)])
    return counts.select(F.explode(rows).alias("r")).select(
        F.lit(model).alias("model"),
        "r.column_name",
        F.lit("not_null").alias("check_name"),
        F.lit(None).cast("string").alias("target"),
        F.col("r.failures").cast("bigint").alias("failures"),
    )


def _value_counts(child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """Rows per value of a foreign key: (value, rows, known).

    Rows are counted before the join, so a value that many rows share is one row in it.
    """
    keys = parent.select(F.col(field).alias("key")).where("key is not null").distinct()
    values = child.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("rows"))
    return values.join(keys, values["value"] == keys["key"], "left").select("value", "rows", F.col("key").isNotNull().alias("known"))


def _relationship_check(df: DataFrame, check: Check, models: dict[str, DataFrame]) -> DataFrame:
    parent, field = check.target.split(".", 1)
    orphans = _value_counts(df, check.column, models[parent], field).where("value is not null and not known")
    return orphans.agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("failures")).select(
        F.lit(check.model).alias("model"),
        F.lit(check.column).alias("column_name"),
        F.lit("relationships").alias("check_name"),
        F.lit(check.target).alias("target"),
        F.col("failures").cast("bigint").alias("failures"),
    )


def _unique_check(model: str, df: DataFrame, column: str) -> DataFrame:
    """Number of distinct non-NULL values that occur more than once."""
    return check_unique(df, column).agg(F.count(F.lit(1)).alias("failures")).select(
        F.lit(model).alias("model"),
        F.lit(column).alias("column_name"),
        F.lit("unique").alias("check_name"),
        F.lit(None).cast("string").alias("target"),
        F.col("failures").cast("bigint").alias("failures"),
    )


def quality_report(models: dict[str, DataFrame], checks=WAREHOUSE_CHECKS) -> DataFrame:
    """One row per check: model, column_name, check_name, target, failures.

    ``not_null`` counts NULL rows, ``unique`` counts distinct values seen more
    than once, and ``relationships`` counts child rows with a non-NULL value
    missing from the target column.
    """
    parts = []
    per_model: dict[str, list] = {}
    for c in checks:
        if c.kind == "unique":
            parts.append(_unique_check(c.model, models[c.model], c.column))
        elif c.kind == "relationships":
            parts.append(_relationship_check(models[c.model], c, models))
        else:
            per_model.setdefault(c.model, []).append(c)
    for model, group in per_model.items():
        parts.append(_null_checks(model, models[model], group))
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    return report


def enforce_gate(report: DataFrame, report_path: str | None = None) -> list:
    """Collect the (small) report and raise if any check has failures."""
    return raise_on_failures(report.collect(), report_path)


def raise_on_failures(rows: list, report_path: str | None = None) -> list:
    failed = [r for r in rows if r["failures"] and r["failures"] > 0]
    if failed:
        raise QualityGateFailed(failed, report_path)
    return rows


class ConstraintViolation(RuntimeError):
    pass


def enforce_constraints(df: DataFrame, spec) -> None:
    """Raise when a table breaks its NOT NULL columns or its primary key.

    One aggregate counts the NULLs of every required column; one grouped
    count finds repeated keys. Nothing but the counts reaches the driver.
    """
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in spec.required]).first()
    broken = {c: counts[c] for c in spec.required if counts[c]}
    if spec.primary_key:
        repeated = check_unique(df, spec.primary_key).agg(F.count(F.lit(1)).alias("n")).first()["n"]
        if repeated:
            broken[f"{spec.primary_key} (repeated values)"] = repeated
    if broken:
        raise ConstraintViolation(f"{spec.name} breaks its constraints: {broken}")


# -- raw and integrity reports ---------------------------------------------------------------

NULLABLE_RAW = {
    ("categories", "parent_category_id"),
    ("categories", "category_desc"),
    ("content_category", "confidence_score"),
    ("content_category", "attribution_weight"),
    ("user_content_events", "ingested_ts"),
}


def raw_constraint_report(raw: dict[str, DataFrame]) -> DataFrame:
    """NOT NULL and primary-key violations of the six raw tables, zeros included.

    A primary-key violation counts every row whose non-NULL key value occurs
    more than once, copies included.
    """
    parts = []
    for spec in RAW_TABLES:
        df = raw[spec.name]
        required = [c for c in spec.column_names if (spec.name, c) not in NULLABLE_RAW]
        nulls = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in required])
        parts.append(
            nulls.select(
                F.explode(
                    F.array(
                        *[
                            F.struct(
                                F.lit(spec.name).alias("table_name"),
                                F.lit(c).alias("column_name"),
                                F.lit("not_null").alias("constraint_kind"),
                                F.col(c).cast("bigint").alias("violations"),
                            )
                            for c in required
                        ]
                    )
                ).alias("r")
            ).select("r.*")
        )
        if spec.primary_key:
            k = spec.primary_key
            dup = (
                df.where(F.col(k).isNotNull())
                .groupBy(k)
                .count()
                .agg(F.coalesce(F.sum(F.when(F.col("count") > 1, F.col("count"))), F.lit(0)).alias("v"))
            )
            parts.append(
                dup.select(
                    F.lit(spec.name).alias("table_name"),
                    F.lit(k).alias("column_name"),
                    F.lit("primary_key").alias("constraint_kind"),
                    F.col("v").cast("bigint").alias("violations"),
                )
            )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# (child table, child column, parent table, parent column)
RAW_RELATIONSHIPS = (
    ("user_content_events", "user_id", "users", "user_id"),
    ("user_content_events", "session_id", "sessions", "session_id"),
    ("user_content_events", "content_id", "content", "content_id"),
    ("sessions", "user_id", "users", "user_id"),
    ("content_category", "content_id", "content", "content_id"),
    ("content_category", "category_id", "categories", "category_id"),
    ("categories", "parent_category_id", "categories", "category_id"),
)


def orphan_reference_report(staged: dict[str, DataFrame]) -> DataFrame:
    """Orphan rows, orphan values and NULL rows for every implied relationship."""
    parts = []
    for child_t, child_c, parent_t, parent_c in RAW_RELATIONSHIPS:
        counts = _value_counts(staged[child_t], child_c, staged[parent_t], parent_c)
        orphan = F.col("value").isNotNull() & ~F.col("known")
        parts.append(
            counts.agg(
                F.coalesce(F.sum(F.when(orphan, F.col("rows"))), F.lit(0)).alias("orphan_rows"),
                F.count_if(orphan).alias("orphan_values"),
                F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("rows"))), F.lit(0)).alias("null_rows"),
            ).select(
                F.lit(child_t).alias("child_table"),
                F.lit(child_c).alias("child_column"),
                F.lit(parent_t).alias("parent_table"),
                F.lit(parent_c).alias("parent_column"),
                F.col("orphan_rows").cast("bigint"),
                F.col("orphan_values").cast("bigint"),
                F.col("null_rows").cast("bigint"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def event_session_consistency(stg_events: DataFrame, stg_sessions: DataFrame) -> DataFrame:
    """Events disagreeing with their session: unknown id, other user, or before the start."""
    starts = (
        stg_sessions.where(F.col("session_id").isNotNull())
        .groupBy("session_id")
        .agg(F.min("session_start_ts").alias("first_start"), F.lit(1).alias("known"))
    )
    owners = (
        stg_sessions.where(F.col("session_id").isNotNull())
        .select("session_id", "user_id")
        .distinct()
        .withColumn("owner", F.lit(1))
    )
    ev = (
        stg_events.where(F.col("session_id").isNotNull())
        .select("event_id", "session_id", "user_id", "event_ts")
        .join(starts, "session_id", "left")
        .join(owners, ["session_id", "user_id"], "left")
    )
    issues = F.array_compact(
        F.array(
            F.when(F.col("known").isNull(), F.lit("unknown_session")),
            F.when(F.col("known").isNotNull() & F.col("owner").isNull(), F.lit("user_mismatch")),
            F.when(F.col("known").isNotNull() & (F.col("event_ts") < F.col("first_start")), F.lit("before_start")),
        )
    )
    return ev.select("event_id", "session_id", "user_id", "event_ts", F.explode(issues).alias("issue"))
