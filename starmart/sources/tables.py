"""Scans of stored tables.

Raw tables are Parquet folders named after the table. Each scan projects the
table's fixed schema, so the column order and types are the spec's whatever
the files hold, and Catalyst can still prune columns and push filters into the
Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.session import configure
from starmart.sources.schemas import ALL_TABLES, RAW_TABLES, TableSpec


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one raw table from ``base_dir`` with its declared column types."""
    configure(spark)
    spec: TableSpec = ALL_TABLES[name]
    # The declared schema spares Spark from reading file footers to infer one.
    df = spark.read.schema(spec.schema).parquet(table_path(base_dir, name))
    return df.select(*[F.col(c).cast(t).alias(c) for c, t, _ in spec.columns])


def scan_table(spark: SparkSession, path: str) -> DataFrame:
    """Read any stored table (a model's output or its own earlier result)."""
    configure(spark)
    return spark.read.parquet(path)


def ensure_tables(spark: SparkSession, location: str, database: str = "raw", specs=None) -> list[str]:
    """Create the raw namespace and its empty typed tables, if they are missing.

    Existing tables are left as they are (never migrated). Returns the
    qualified table names.
    """
    configure(spark)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    names = []
    for spec in specs or RAW_TABLES:
        cols = ", ".join(f"{n} {t.simpleString()}" for n, t, _ in spec.columns)
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {database}.{spec.name} ({cols}) USING parquet "
            f"LOCATION '{location.rstrip('/')}/{spec.name}'"
        )
        names.append(f"{database}.{spec.name}")
    return names


def materialize_view(df: DataFrame, name: str) -> DataFrame:
    """Expose a model by name without storing it."""
    df.createOrReplaceTempView(name)
    return df
