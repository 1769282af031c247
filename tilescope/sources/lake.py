"""Writing and reading the lake's layers.

Layers are Parquet folders partitioned by slice (``type=/year=/quarter=``).
Replacing slices uses Spark's dynamic partition overwrite: a job writes into
a staging folder and, at commit, swaps in exactly the slices it produced, so
a job that dies before commit leaves the layer as it was, and slices outside
the job are never touched.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.errors import AnalysisException

from tilescope.operators.quality import slice_predicate
from tilescope.schema import SLICE


def slice_path(root: str, type_: str, year: int, quarter: int) -> str:
    return f"{root.rstrip('/')}/type={type_}/year={year}/quarter={quarter}"


#: Slices that a task writes side by side; the rows of further ones are sorted first.
OPEN_SLICES = 64
OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"


@contextmanager
def slices_side_by_side(spark: SparkSession) -> Iterator[None]:
    """Within it, a task writes each row straight to its slice's file. By default Spark
    sorts the rows by slice, which spills their polygon texts where memory is short."""
    before = spark.conf.get(OPEN_FILES_SETTING)
    spark.conf.set(OPEN_FILES_SETTING, str(OPEN_SLICES))
    try:
        yield
    finally:
        spark.conf.set(OPEN_FILES_SETTING, before)


def write_slices(rows: DataFrame, root: str, replace: list[tuple] | None = None,
                 marks: dict[tuple, int] | None = None) -> None:
    """Writes ``rows`` partitioned by slice, replacing the slices it holds.

    ``replace`` lists the slices the caller processed, which are all that
    ``rows`` holds; any of them that has no rows is overwritten with an empty
    file, so it reads as empty instead of keeping its old rows. Other slices
    under ``root`` stay unchanged. The rows are written once and counted per
    slice as they pass.

    Before anything is replaced, the slices' commit entries are withdrawn, so a
    job that stops halfway leaves every one of them recognisably unfinished.
    ``marks`` identify the input that each slice was made from.
    """
    spark, slices = rows.sparkSession, [tuple(s) for s in replace or []]
    if slices:
        record_commits(spark, root, [(*s, WITHDRAWN, None) for s in slices])
        passing = Observation()
        rows = rows.observe(passing, *[F.count_if(slice_predicate([s])).alias(f"n{i}") for i, s in enumerate(slices)])
    with slices_side_by_side(spark):
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*SLICE).parquet(root))
    if slices:
        counts = {s: passing.get[f"n{i}"] for i, s in enumerate(slices)}
        write_empty_slices(spark, root, rows.schema, [s for s in slices if not counts[s]])
        record_commits(spark, root, [(*s, n, (marks or {}).get(s)) for s, n in counts.items()])


# Per-slice commit log kept beside a layer; the leading underscore hides it
# from readers of the layer itself.
COMMITS = "_commits"
#: Row count of an entry that withdraws the slice's earlier ones.
WITHDRAWN = -1


def record_commits(spark: SparkSession, root: str, slices: list[tuple]) -> None:
    """Appends (slice, rows, input mark) entries."""
    (spark.createDataFrame(slices, "type string, year int, quarter int, rows long, input long")
     .withColumn("committed_at", F.current_timestamp())
     .coalesce(1).write.mode("append").parquet(f"{root.rstrip('/')}/{COMMITS}"))


def input_marks(rows: DataFrame) -> dict[tuple, int]:
    """One number per slice that changes with its rows, copies included."""
    mark = F.sum(F.shiftrightunsigned(F.xxhash64(*rows.columns), 40))
    return {tuple(r[:3]): r[3] for r in rows.groupBy(*SLICE).agg(mark).collect()}


def incomplete_slices(spark: SparkSession, root: str, schema: StructType, slices: list[tuple],
                      marks: dict[tuple, int] | None = None) -> list[tuple]:
    """Slices of ``slices`` whose rows under ``root`` do not match their last
    commit entry: never committed, half written, or changed since. With
    ``marks``, also those made from other input."""
    try:
        commits = spark.read.parquet(f"{root.rstrip('/')}/{COMMITS}")
        last = {tuple(r[:3]): r[3] for r in commits.groupBy(*SLICE)
                .agg(F.max_by(F.struct("rows", "input"), "committed_at")).collect()}
    except AnalysisException:
        last = {}
    try:
        on_disk = {tuple(r[:3]): r[3] for r in slice_counts(read_layer(spark, root, schema).where(slice_predicate(slices))).collect()}
    except AnalysisException:
        on_disk = {}

    def complete(s: tuple) -> bool:
        return s in last and last[s]["rows"] == on_disk.get(s, 0) and (
            marks is None or last[s]["input"] == marks.get(s))

    return [s for s in slices if not complete(tuple(s))]


def write_empty_slices(spark: SparkSession, root: str, schema: StructType,
                       slices: list[tuple]) -> None:
    """Overwrites each listed slice folder with one empty Parquet file."""
    data_schema = StructType([f for f in schema.fields if f.name not in SLICE])
    for t, y, q in slices:
        (spark.createDataFrame([], data_schema).coalesce(1)
         .write.mode("overwrite").parquet(slice_path(root, t, y, q)))


def write_table(df: DataFrame, path: str) -> None:
    """Overwrites one unpartitioned table."""
    df.write.mode("overwrite").parquet(path)


def read_layer(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """A slice-partitioned layer with a declared schema, slice columns typed
    as declared. Filters on the slice columns prune folders at planning time."""
    df = spark.read.schema(schema).option("basePath", root).parquet(root)
    # Partition columns come back last; restore the declared order.
    return df.select(*schema.fieldNames())


def slice_counts(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*SLICE).agg(F.count(F.lit(1)).alias("rows"))
