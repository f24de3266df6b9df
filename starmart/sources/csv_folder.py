"""Reading a folder of CSV files record by record, where quoted fields may hold line breaks.

Files are read as splittable text, so a file of any size is read in parallel. Whether a line starts inside a quoted
field follows from the number of quotes before it: each split counts its own, the totals of all splits are summed in
file order, and lines are then numbered within their splits. Only lines that belong to a record of several lines are
gathered, record by record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.sources.schemas import DROP_TABLES
from starmart.sources.snapshots import SnapshotStore

# What a line that opens a quoted field and does not close it looks like: whole fields, then a quote after a comma.
OPENS = r'^(?:(?:"[^"]*+(?:""[^"]*+)*+"|[^,"]*+),)*+"[^"]*+(?:""[^"]*+)*+$'
# What a line that ends such a field looks like: the quote is followed by a comma or nothing.
CLOSES = r'^[^"]*+(?:""[^"]*+)*+"(?:,(?:"[^"]*+(?:""[^"]*+)*+"|[^,"]*+))*+(?:,"[^"]*+(?:""[^"]*+)*+)?\r?$'


class MissingFiles(RuntimeError):
    pass


class BrokenQuotes(RuntimeError):
    pass


def check_files(store: SnapshotStore, folder: str) -> None:
    missing = [s.file_name for s in DROP_TABLES if not store.exists(f"{folder.rstrip('/')}/{s.file_name}")]
    if missing:
        raise MissingFiles(f"{folder} lacks {', '.join(missing)}; nothing was loaded")


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of the six files with its place: file_name, path, block (start of the split) and at (in the split)."""
    out = None
    for spec in DROP_TABLES:
        text = spark.read.option("lineSep", "\n").text(f"{folder.rstrip('/')}/{spec.file_name}")
        part = text.select(
            F.lit(spec.file_name).alias("file_name"), F.col("_metadata.file_path").alias("path"),
            F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("at"), F.col("value").alias("line"),
        )
        out = part if out is None else out.unionByName(part)
    return out


def _ahead(totals: DataFrame, column: str) -> DataFrame:
    """Adds the sum of a column over all earlier splits of the same file; there is one row for each split."""
    order = Window.partitionBy("file_name").orderBy("path", "block").rowsBetween(Window.unboundedPreceding, -1)
    return totals.withColumn(column, F.coalesce(F.sum(column).over(order), F.lit(0)))


def read_records(store: SnapshotStore, folder: str, drop_id: str) -> DataFrame:
    """The folder's records as landed lines: drop_id, file_name, line_no (of the record, 1 for the header) and line.

    Each of the six files may also be a folder of part files, which count as one file in the order of their names. Lines end
    with a line feed, or a carriage return and a line feed; breaks inside quoted fields stay as they are. A quote
    where no field begins or ends fails here, as everything after it would be misread.
    """
    split = ["file_name", "path", "block"]
    quotes = F.length("line") - F.length(F.replace("line", F.lit('"'), F.lit("")))
    landed = store.write(_lines(store.spark, folder).withColumn("odd", (quotes % 2).cast("int")), "_landed_text")
    lines = store.spark.read.parquet(landed)
    before = _ahead(lines.groupBy(*split).agg(F.sum("odd").alias("odd_before")), "odd_before")
    within = Window.partitionBy(*split).orderBy("at")
    earlier = F.coalesce(F.sum("odd").over(within.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = lines.join(before, split).withColumn("inside", (earlier + F.col("odd_before")) % 2 == 1)
    placed = placed.withColumn("starts", F.sum(F.when(F.col("inside"), 0).otherwise(1)).over(within.rowsBetween(Window.unboundedPreceding, 0)))
    numbered = store.spark.read.parquet(store.write(placed.drop("odd_before"), "_landed_lines"))

    open_line = F.col("odd") == 1
    wrong = numbered.where(open_line & ~F.when(F.col("inside"), F.col("line").rlike(CLOSES)).otherwise(F.col("line").rlike(OPENS)))
    first = wrong.select("file_name", F.substring("line", 1, 80).alias("line")).first()
    if first:
        raise BrokenQuotes(f"{first.file_name} has a quote out of place: {first.line}")
    unclosed = numbered.groupBy("file_name").agg(F.sum("odd").alias("n")).where("n % 2 = 1").first()
    if unclosed:
        raise BrokenQuotes(f"{unclosed.file_name} ends inside a quoted field")

    starts = _ahead(numbered.groupBy(*split).agg(F.max("starts").alias("starts_before")), "starts_before")
    records = numbered.join(starts, split).withColumn("line_no", (F.col("starts") + F.col("starts_before")).cast("int"))
    several = F.col("inside") | open_line
    pieces = F.transform(F.array_sort(F.collect_list(F.struct("path", "block", "at", "line"))), lambda p: p["line"])
    joined = records.where(several).groupBy("file_name", "line_no").agg(F.array_join(pieces, "\n").alias("line"))
    single = records.where(~several).select("file_name", "line_no", "line")
    return single.unionByName(joined).select(F.lit(drop_id).alias("drop_id"), "file_name", "line_no", F.regexp_replace("line", r"\r\z", "").alias("line"))
