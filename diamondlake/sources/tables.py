"""Writers for the stored tables and their write modes.

Plain Parquet has no transactions, so every writer checks its batch first and relies on
Spark's job commit (files appear only when the write succeeds). One writer per table is
assumed; publishing is not atomic across several tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from diamondlake.session import checkpoint_root
from diamondlake.sources.pullfiles import add_pull_files, mounted_folder


class SchemaMismatch(ValueError):
    """A batch carries columns that the stored table does not have."""


def table_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath) and any(not f.getPath().getName().startswith(("_", "."))
                                    for f in fs.listStatus(jpath))


def read_table(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """Read a stored table; a table never written reads as empty with the given schema."""
    if table_exists(spark, path):
        return spark.read.parquet(path)
    if schema is None:
        raise FileNotFoundError(path)
    return spark.createDataFrame([], schema)


def _write_counted(df: DataFrame, path: str, mode: str, partition_cols: list[str] | None = None,
                   cluster: bool = False, overwrite: str = "static") -> int:
    """Write a batch, unless it is empty, and return its number of rows.

    Rows are counted as they are written, so the batch is neither stored nor computed for it. A
    partitioned write of no rows changes nothing unless it replaces the whole table, so only other
    writes look for a first row beforehand.
    """
    replaces = mode == "overwrite" and overwrite == "static"
    if (replaces or not partition_cols) and df.isEmpty():
        return 0
    written = Observation()
    # Observed behind the shuffle: tasks that run again there are not counted twice.
    writer = _clustered(df, partition_cols or [], cluster) \
        .observe(written, F.count(F.lit(1)).alias("n")).write.mode(mode) \
        .option("partitionOverwriteMode", overwrite)
    writer = writer.partitionBy(*partition_cols) if partition_cols else writer
    writer.parquet(path)
    return written.get["n"]


def _clustered(df: DataFrame, cols: list[str], cluster: bool) -> DataFrame:
    """With ``cluster``, gather each partition value's rows into one task before writing, so
    every folder gets one file. Meant for many small partition values (a pull second, a pull
    day), not for values that each hold a large share of the table.

    The task count is given explicitly (the shuffle partition setting), so adaptive execution
    keeps that many writers instead of merging them into a few that create every folder.
    """
    if not cluster:
        return df
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(n, *cols)


def replace_partition(df: DataFrame, path: str, partition_cols: list[str] | str,
                      cluster: bool = False) -> int:
    """Overwrite only the partitions present in the batch; other partitions stay as they are.

    An empty batch writes nothing and returns 0. Returns the number of rows written.
    """
    cols = [partition_cols] if isinstance(partition_cols, str) else list(partition_cols)
    return _write_counted(df, path, "overwrite", cols, cluster, overwrite="dynamic")


def replace_all(df: DataFrame, path: str, partition_cols: list[str] | None = None) -> int:
    """Replace the whole table, unless the batch is empty: then the old table stays and 0 is returned."""
    return _write_counted(df, path, "overwrite", partition_cols)


def append_rows(df: DataFrame, path: str, schema: StructType | None = None,
                partition_cols: list[str] | None = None, cluster: bool = False) -> int:
    """Append by column name with no de-duplication; an empty batch does nothing."""
    spark = df.sparkSession
    if schema is None and table_exists(spark, path):
        schema = spark.read.parquet(path).schema
    if schema is not None:
        df = conform_to_schema(df, schema)
    return _write_counted(df, path, "append", partition_cols, cluster)


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Align a batch to a stored schema by name.

    Stored columns absent from the batch become typed NULLs; batch columns unknown to the
    stored schema are an error that names them. The result has the stored order and types.
    """
    stored = {f.name.lower(): f for f in schema.fields}
    unknown = [c for c in df.columns if c.lower() not in stored]
    if unknown:
        raise SchemaMismatch(f"columns not in the stored table: {sorted(unknown)}")
    present = {c.lower(): c for c in df.columns}
    cols = []
    for f in schema.fields:
        src = present.get(f.name.lower())
        expr = F.col(f"`{src}`") if src is not None else F.lit(None)
        cols.append(expr.cast(f.dataType).alias(f.name))
    return df.select(*cols)


def conform_to_table(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """The first batch fixes a table's schema; later batches are aligned to it."""
    if not table_exists(spark, path):
        return df
    return conform_to_schema(df, spark.read.parquet(path).schema)


def replace_keys(rows: DataFrame, path: str, key: str, partition_col: str,
                 keys: DataFrame | None = None) -> None:
    """Replace all stored rows of some keys by ``rows``, rewriting only the partitions concerned.

    ``keys`` are those of ``rows`` unless given; keys without a row are removed. A scan of the key
    column alone finds the partitions that hold them, so a key may move to another one. The new
    partitions are checkpointed in the shared folder before they replace the old ones.
    """
    spark = rows.sparkSession
    keys = (rows if keys is None else keys).select(key).distinct()
    old = spark.read.parquet(path)
    rows = conform_to_schema(rows, old.schema)
    touched = old.select(key, partition_col).join(keys, key, "left_semi").select(partition_col) \
        .union(rows.select(partition_col)).distinct()
    # One value per partition folder.
    values = {row[0] for row in touched.collect()}

    def among(found: set) -> Column:
        listed = F.col(partition_col).isin([value for value in found if value is not None])
        return F.coalesce(listed, F.lit(None in found))

    merged = old.where(among(values)).join(keys, key, "left_anti").unionByName(rows) \
        .checkpoint(eager=True)
    filled = {row[0] for row in merged.select(partition_col).distinct().collect()}
    whole = filled != values
    if whole:  # Overwriting single partitions can't empty one.
        merged = merged.unionByName(old.where(~among(values))).checkpoint(eager=True)
    merged.write.mode("overwrite").option("partitionOverwriteMode", "static" if whole else "dynamic") \
        .partitionBy(partition_col).parquet(path)


def upsert_by_key(spark: SparkSession, batch: DataFrame, path: str, key: str,
                  order_col: str | None = None, partition_cols: list[str] | None = None,
                  schema: StructType | None = None) -> int:
    """Insert or replace whole rows by key.

    Within the batch the row with the greatest ``order_col`` wins (whole-row replace, so absent
    fields become NULL). Stored rows whose key is in the batch are dropped, wherever they are,
    so a key that changes partition moves. A table with one partition column has only the
    partitions rewritten that hold or get a row of the batch. Returns the number of batch rows
    applied.
    """
    if batch.isEmpty():
        return 0
    if order_col is not None:
        rest = [c for c in batch.columns if c != key]
        ordered = [order_col] + [c for c in rest if c != order_col]
        latest = batch.groupBy(key).agg(F.max(F.struct(*ordered)).alias("_r"))
        batch = latest.select(key, *[F.col(f"_r.{c}").alias(c) for c in rest]).select(*batch.columns)
    else:
        batch = batch.dropDuplicates([key])
    checkpoint_root(spark)
    batch = batch.checkpoint(eager=True)
    n = batch.count()
    if not table_exists(spark, path):
        merged = batch if schema is None else conform_to_schema(batch, schema)
    elif partition_cols and len(partition_cols) == 1:
        replace_keys(batch, path, key, partition_cols[0])
        return n
    else:
        old = spark.read.parquet(path)
        merged = old.join(batch.select(key), on=key, how="left_anti") \
            .unionByName(conform_to_schema(batch, old.schema)).checkpoint(eager=True)
    writer = merged.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_cols:
        writer = writer.partitionBy(*partition_cols)
    writer.parquet(path)
    return n


def pull_id(ts: str = "pulled_at"):
    """A pull's folder name: its UTC second as yyyyMMddTHHmmssZ."""
    return F.date_format(F.col(ts), "yyyyMMdd'T'HHmmss'Z'")


def add_pulls(df: DataFrame, path: str) -> int:
    """Add rows with a ``pull_id`` to the archive, one folder per pull; returns their number."""
    folder = mounted_folder(df.sparkSession, path)
    if folder is None:
        return append_rows(df, path, partition_cols=["pull_id"], cluster=True)
    return add_pull_files(df, folder)


def snapshot_pulls(df: DataFrame, path: str, ts: str = "pulled_at") -> int:
    """Archive rows under one folder per pull second; replaying a pull rewrites only its folder."""
    out = df.withColumn("pull_id", pull_id(ts))
    if not table_exists(df.sparkSession, path):  # Nothing to rewrite.
        return add_pulls(out, path)
    return replace_partition(out, path, ["pull_id"], cluster=True)
