"""Parquet stores: bronze (streamed), backfilled history and their union as ticks."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from candlewick.config import SOURCE_BACKFILL, SOURCE_STREAM
from candlewick.functions.numbers import nan_to_null
from candlewick.functions.time import epoch_ms
from candlewick.schemas import BACKFILL_SCHEMA, BRONZE_SCHEMA


def table_path(root: str, name: str) -> str:
    """Path of a named single-file table in a folder of tables."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_parquet(spark: SparkSession, paths: str | Iterable[str], schema: str,
                 where: Column | None = None, *, skip_unreadable: bool = False,
                 absent_ok: bool = False) -> DataFrame:
    """Parquet with a fixed schema.

    A damaged file or an absent path raises, so that no table is ever rewritten from a part of
    its rows. Readers that only serve data may skip damaged files, and those of outputs that a
    first run has yet to write may take an absent path as empty. Columns are matched by name, and
    a file lacking a column gives nulls. A fixed schema also keeps partition values such as dates
    as text.
    """
    path_list = [paths] if isinstance(paths, str) else list(paths)
    frames = []
    for path in path_list:
        try:
            df = (spark.read.schema(schema).option("ignoreCorruptFiles", str(skip_unreadable).lower())
                  .option("recursiveFileLookup", "false").parquet(path))
        except AnalysisException as exc:
            if absent_ok and exc.getCondition() == "PATH_NOT_FOUND":
                continue
            raise
        frames.append(df)
    if not frames:
        frames = [spark.createDataFrame([], schema)]
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df)
    return out if where is None else out.where(where)


def _is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, on any file system that Spark reads."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return files.getFileStatus(place).isDirectory()


def stream_parquet(spark: SparkSession, path: str, schema: str,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """A folder of Parquet files as a stream of appended files.

    A path of a single file streams that file from its folder.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if not _is_folder(spark, path):
        folder, _, name = path.rstrip("/").rpartition("/")
        return reader.option("pathGlobFilter", name).parquet(folder or ".")
    return reader.parquet(path)


def _streamed(raw: DataFrame) -> DataFrame:
    return raw.select(
        F.lit(SOURCE_STREAM).alias("source"), "seq", "symbol",
        nan_to_null(F.col("price")).alias("price"), "volume", "event_time", "timestamp",
        "arrived_at", "partition")


def _backfilled(raw: DataFrame) -> DataFrame:
    return raw.select(
        F.lit(SOURCE_BACKFILL).alias("source"), F.lit(None).cast("bigint").alias("seq"), "symbol",
        nan_to_null(F.col("price")).alias("price"), "volume",
        epoch_ms(F.col("timestamp")).alias("event_time"), "timestamp",
        F.lit(None).cast("timestamp").alias("arrived_at"), F.lit(None).cast("int").alias("partition"))


def bronze_ticks(spark: SparkSession, paths: str | Iterable[str],
                 symbols: Iterable[str] | None = None, skip_unreadable: bool = True) -> DataFrame:
    """Streamed bronze rows as ticks; ``symbols`` restricts the scan (pushed to Parquet).

    An absent store is empty, but raises where unreadable files would too.
    """
    where = F.col("symbol").isin(list(symbols)) if symbols is not None else None
    raw = read_parquet(spark, paths, BRONZE_SCHEMA, where, skip_unreadable=skip_unreadable,
                       absent_ok=skip_unreadable)
    return _streamed(raw)


def backfill_ticks(spark: SparkSession, paths: str | Iterable[str],
                   symbols: Iterable[str] | None = None,
                   skip_unreadable: bool = True) -> DataFrame:
    """Backfilled history as ticks; zone-less timestamps are UTC and event_time derives from them."""
    where = F.col("symbol").isin(list(symbols)) if symbols is not None else None
    raw = read_parquet(spark, paths, BACKFILL_SCHEMA, where, skip_unreadable=skip_unreadable,
                       absent_ok=True)
    return _backfilled(raw)


def stored_ticks(spark: SparkSession, bronze_paths: str | Iterable[str],
                 backfill_paths: str | Iterable[str],
                 symbols: Iterable[str] | None = None, skip_unreadable: bool = True) -> DataFrame:
    """The whole store, streamed and backfilled parts together, as one tick table.

    A part that does not exist yet is empty. Jobs that rewrite tables from the ticks set
    ``skip_unreadable`` to False, so that a damaged file or a mistyped path of the streamed part stops
    them.
    """
    symbols = list(symbols) if symbols is not None else None
    return (bronze_ticks(spark, bronze_paths, symbols, skip_unreadable)
            .unionByName(backfill_ticks(spark, backfill_paths, symbols, skip_unreadable)))


def changed_ticks(spark: SparkSession, bronze_paths: str | Iterable[str],
                  backfill_paths: str | Iterable[str], since_ms: int) -> DataFrame:
    """Stored ticks from files written after ``since_ms`` (epoch ms), for incremental jobs;
    the file modification time comes from the scan's own file metadata."""
    newer = F.col("_metadata.file_modification_time") > F.timestamp_millis(F.lit(since_ms))

    def fresh(paths, schema):
        path_list = [paths] if isinstance(paths, str) else list(paths)
        out = spark.createDataFrame([], schema)
        for path in path_list:
            try:
                out = out.unionByName(read_parquet(spark, path, schema).where(newer))
            except AnalysisException as exc:
                if exc.getCondition() != "PATH_NOT_FOUND":  # a store that nothing was written to
                    raise
        return out

    return _streamed(fresh(bronze_paths, BRONZE_SCHEMA)).unionByName(
        _backfilled(fresh(backfill_paths, BACKFILL_SCHEMA)))


def arrival_order() -> list[Column]:
    """Columns that order streamed ticks by arrival."""
    return [F.col("arrived_at"), F.col("partition"), F.col("seq")]


def same_instant_key() -> Column:
    """Order of ticks that share a timestamp: backfill before stream, backfill rows by lower price
    then volume, stream rows by arrival. The first one survives deduplication."""
    is_backfill = F.col("source") == F.lit(SOURCE_BACKFILL)
    return F.struct(
        F.when(is_backfill, F.lit(0)).otherwise(F.lit(1)).alias("rank"),
        F.when(is_backfill, F.col("price")).alias("bf_price"),
        F.when(is_backfill, F.col("volume")).alias("bf_volume"),
        *arrival_order())


def tick_order_key() -> Column:
    """Total order of a symbol's ticks: by timestamp, then as ``same_instant_key``."""
    return F.struct(F.unix_micros(F.col("timestamp")).alias("us"), same_instant_key().alias("next"))
