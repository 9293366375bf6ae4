"""The stock lake: Parquet partitioned by stock day, then warehouse.

Reads always pass the declared schema, so warehouse ids such as ``00007`` and
``7`` stay distinct text and an empty lake still has its columns. Writes
rebalance rows by day and group of warehouses first: each task then writes few
files, and adaptive execution splits a partition that holds a hot warehouse
or day instead of leaving it to one task.

Streams land their micro-batches beside the lake, in ``<lake>-landed``: each
in a folder of its own with the same partitions, which counts once its commit
marker is written. Reads of the lake include them. Before partitions of the
lake are replaced, landed batches are folded into it.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockflow import schemas
from stockflow.sources.markers import read_marker, unique_folder, write_marker

APPEND = "append"
REPLACE = "replace"


def _read_folder(spark: SparkSession, path: str) -> DataFrame:
    try:
        return spark.read.schema(schemas.LAKE_SCHEMA).parquet(path)
    except AnalysisException as error:
        if "PATH_NOT_FOUND" in str(error) or "Path does not exist" in str(error):
            return spark.createDataFrame([], schemas.LAKE_SCHEMA)
        raise


def _read_landed(spark: SparkSession, path: str, batches: list[str]) -> DataFrame:
    root = f"{path.rstrip('/')}-landed/rows"
    schema = T.StructType([*schemas.LAKE_SCHEMA.fields, T.StructField("batch", T.StringType())])
    found = spark.read.schema(schema).option("basePath", root).parquet(*[f"{root}/batch={batch}" for batch in batches])
    return found.select(*schemas.LAKE_COLUMNS)


def read_lake(spark: SparkSession, path: str) -> DataFrame:
    """Every lake row, repeats and landed batches included, with the declared
    lake types.

    A lake that does not exist yet reads as an empty table with the same
    columns.
    """
    lake = _read_folder(spark, path).select(*schemas.LAKE_COLUMNS)
    landed = _landed_batches(spark, path)
    return lake.union(_read_landed(spark, path, landed)) if landed else lake


def lake_schema_text(spark: SparkSession, path: str) -> str:
    """The schema the lake is read with, as a tree string."""
    return read_lake(spark, path).schema.treeString()


def to_lake_rows(df: DataFrame) -> DataFrame:
    """Project source-shaped rows onto the lake's columns, the day replacing
    the stock timestamp."""
    return df.select(
        F.col("id").cast("bigint").alias("id"),
        F.col("item_name").cast("string").alias("item_name"),
        F.col("opening_stock").cast("int").alias("opening_stock"),
        F.col("receipts").cast("int").alias("receipts"),
        F.col("issues").cast("int").alias("issues"),
        F.col("unit_value").cast("decimal(10,2)").alias("unit_value"),
        F.to_date("stock_date").alias("stock_date"),
        F.col("warehouse_id").cast("string").alias("warehouse_id"),
    )


# Floor on the size of a coalesced write partition. A partitioned write costs
# per output file far more than per byte, so a small upload touching
# thousands of day-warehouse directories must still be spread over all task
# slots instead of being coalesced into one task; large writes are unaffected
# because their partitions reach the advisory size first.
WRITE_MIN_PARTITION_SIZE = "1KB"
# A partition above this size is split, and each piece writes a file of its own
# into every directory that it holds. With many shuffle partitions, each holds
# few directories, so only a hot directory gets several files and the number of
# files doesn't grow with the rows.
WRITE_PARTITION_SIZE = "64MB"
WRITE_SHUFFLE_PARTITIONS = 1000
# Coalesced write partitions per task slot: enough that no slot waits long for
# the last ones.
WRITE_PARTITIONS_PER_SLOT = 8
# On a local or mounted disk, Hadoop writes a checksum file beside every data
# file. Lakes have very many small files, whose creation takes most of a write,
# and Parquet pages carry checksums of their own, so lake writes do without.
# Other file systems are not affected.
WITHOUT_CHECKSUM_FILES = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


@contextmanager
def _session_conf(spark: SparkSession, key: str, value: str):
    previous = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous)


def write_lake(df: DataFrame, path: str, mode: str = APPEND) -> int:
    """Write lake-shaped rows under ``path`` and return how many were written.

    ``mode="append"`` adds files; ``mode="replace"`` overwrites exactly the
    partitions that receive rows (dynamic partition overwrite) and leaves all
    others untouched, which makes a rerun over the same whole days safe.
    Rows are rebalanced by day and group of warehouses, so each directory gets few
    files and adaptive execution splits a skewed directory over several
    tasks. The count is observed during the write, so the input is read once.
    """
    if mode == REPLACE:
        fold_landed(df.sparkSession, path)
    return _write(df, path, mode)


def _write(df: DataFrame, path: str, mode: str) -> int:
    spark = df.sparkSession
    slots = spark.sparkContext.defaultParallelism
    observation = Observation()
    # Each task creates the day folders that it writes to, so a day's warehouses
    # go to few tasks, but to enough to write a single day in parallel.
    rows = (
        df.select(*schemas.LAKE_COLUMNS)
        .observe(observation, F.count(F.lit(1)).alias("rows"))
        .withColumn("warehouse_group", F.pmod(F.hash("warehouse_id"), F.lit(slots)))
        .hint("rebalance", WRITE_SHUFFLE_PARTITIONS, "stock_date", "warehouse_group")
        .drop("warehouse_group")
    )
    writer = rows.write.partitionBy(*schemas.LAKE_PARTITION_COLUMNS).options(**WITHOUT_CHECKSUM_FILES)
    if mode == REPLACE:
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    elif mode == APPEND:
        writer = writer.mode("append")
    else:
        raise ValueError(f"unknown lake write mode {mode!r}")
    tasks = str(WRITE_PARTITIONS_PER_SLOT * slots)
    with (_session_conf(spark, "spark.sql.adaptive.coalescePartitions.minPartitionSize", WRITE_MIN_PARTITION_SIZE),
          _session_conf(spark, "spark.sql.adaptive.coalescePartitions.minPartitionNum", tasks),
          _session_conf(spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", WRITE_PARTITION_SIZE)):
        writer.parquet(path)
    try:
        return int(observation.get.get("rows", 0))
    except Exception:
        # An input without partitions runs no task, so nothing is observed.
        if df.isEmpty():
            return 0
        raise


def partition_file_counts(spark: SparkSession, path: str) -> DataFrame:
    """Rows and data files of each day-warehouse partition of the lake."""
    return (
        read_lake(spark, path)
        .select("stock_date", "warehouse_id", F.input_file_name().alias("file"))
        .groupBy("stock_date", "warehouse_id")
        .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("file").alias("files"))
    )


def compact_lake(spark: SparkSession, path: str, staging: str, min_files: int = 2) -> int:
    """Rewrite each partition holding ``min_files`` or more files as few files.

    Rows are unchanged, repeats included, and stay in their own partition.
    The rows of the affected partitions are first copied to ``staging`` (a
    new folder in the shared work folder), so the rewrite never reads the
    files it replaces;
    the replacement is one dynamic-overwrite job whose commit swaps each
    partition's directory in turn. Returns the number of rows rewritten.
    """
    lake = read_lake(spark, path)
    crowded = (
        lake.select("stock_date", "warehouse_id", F.input_file_name().alias("file"))
        .groupBy("stock_date", "warehouse_id")
        .agg(F.countDistinct("file").alias("files"))
        .where(F.col("files") >= min_files)
        .select("stock_date", "warehouse_id")
    )
    # One row per partition of the lake: small enough to spare its rows a shuffle.
    affected = lake.join(F.broadcast(crowded), ["stock_date", "warehouse_id"], "left_semi")
    affected.select(*schemas.LAKE_COLUMNS).write.parquet(staging)
    staged = spark.read.schema(schemas.LAKE_SCHEMA).parquet(staging)
    return write_lake(staged, path, mode=REPLACE)


def dedupe_lake(spark: SparkSession, path: str, staging: str) -> DataFrame:
    """Rewrite the partitions that hold repeated rows without the copies.

    Returns the copies report (one row per distinct lake row with the number
    of times it occurred), taken before the rewrite and kept in ``staging``. Only
    partitions with a repeated row are rewritten, in one dynamic-overwrite
    job, from a staged copy in ``staging`` (a new folder in the shared work
    folder).
    """
    lake = read_lake(spark, path)
    report = lake.groupBy(*schemas.LAKE_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    report.write.parquet(f"{staging}/copies")
    report = spark.read.schema(report.schema).parquet(f"{staging}/copies")
    repeated = report.where(F.col("copies") > 1).select("stock_date", "warehouse_id").distinct()
    fixed = report.join(repeated, ["stock_date", "warehouse_id"], "left_semi").select(*schemas.LAKE_COLUMNS)
    fixed.write.parquet(f"{staging}/rows")
    write_lake(spark.read.schema(schemas.LAKE_SCHEMA).parquet(f"{staging}/rows"), path, mode=REPLACE)
    return report


def _marked(spark: SparkSession, path: str, kind: str) -> set[str]:
    """The values of all markers of a kind beside the lake."""
    try:
        return {row["value"] for row in spark.read.text(f"{path.rstrip('/')}-landed/{kind}/*").distinct().collect()}
    except AnalysisException as error:
        if "PATH_NOT_FOUND" in str(error) or "Path does not exist" in str(error):
            return set()
        raise


def _landed_batches(spark: SparkSession, path: str) -> list[str]:
    """Committed batches that are not folded into the lake yet."""
    committed = _marked(spark, path, "committed")
    folded = {batch for value in (_marked(spark, path, "folded") if committed else ()) for batch in value.rsplit(" ", 1)[1].split(",")}
    return sorted(committed - folded)


def land_once(rows: DataFrame, path: str, batch: str) -> None:
    """Append lake-shaped ``rows`` to the lake as the batch of this name.

    Only these rows are written. Repeating the call, say after a crash at any
    point, adds nothing: a batch whose marker exists is skipped, and the
    folder of an interrupted attempt is never read.
    """
    spark, root = rows.sparkSession, f"{path.rstrip('/')}-landed"
    if read_marker(spark, f"{root}/committed/{batch}") is not None:
        return
    attempt = unique_folder(batch)
    _write(rows, f"{root}/rows/batch={attempt}", APPEND)
    write_marker(spark, f"{root}/committed/{batch}", attempt)


def fold_landed(spark: SparkSession, path: str) -> None:
    """Move all landed batches into the lake's own partitions.

    The partitions they touch are staged whole and then overwritten, which may
    be repeated, so a fold that was interrupted is completed by the next one.
    Run it while nobody reads the lake: until a fold is marked as done, its
    rows are read twice. One writer at a time per lake is assumed.
    """
    root = f"{path.rstrip('/')}-landed"
    while True:
        open_folds = _marked(spark, path, "staged") - _marked(spark, path, "folded")
        if not open_folds:
            batches = _landed_batches(spark, path)
            if not batches:
                return
            new, folder = _read_landed(spark, path, batches), unique_folder(f"{root}/fold")
            touched = new.select(*schemas.LAKE_PARTITION_COLUMNS).distinct()
            current = _read_folder(spark, path).join(touched, schemas.LAKE_PARTITION_COLUMNS, "left_semi")
            current.select(*schemas.LAKE_COLUMNS).union(new).write.parquet(folder)
            open_folds = {f"{folder} {','.join(batches)}"}
            write_marker(spark, f"{root}/staged/fold", *open_folds)
        for fold in open_folds:
            _write(_read_folder(spark, fold.rsplit(" ", 1)[0]), path, REPLACE)
            write_marker(spark, f"{root}/folded/fold", fold)
