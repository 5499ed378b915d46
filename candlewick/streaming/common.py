"""Triggers and idempotent per-batch sinks shared by the streaming jobs."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from candlewick.sources.store import read_parquet

CONTINUOUS_TRIGGER = "10 seconds"
FOLD_EVERY = 360  # micro-batches: an hour at the continuous trigger


def with_trigger(writer: DataStreamWriter, available_now: bool) -> DataStreamWriter:
    """Drain what is available and stop, or run every 10 seconds."""
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=CONTINUOUS_TRIGGER)


def write_batch(df: DataFrame, path: str, batch_id: int) -> str:
    """Write one micro-batch's rows to its own folder, replacing any earlier attempt of the
    same batch, so a replay after a failure never duplicates rows. Returns the folder."""
    folder = f"{path.rstrip('/')}/batch_id={batch_id}"
    df.write.mode("overwrite").parquet(folder)
    return folder


def write_changes(df: DataFrame, path: str, batch_id: int) -> str:
    """Add one micro-batch's changed rows to a changelog. Returns their folder."""
    return write_batch(df, _current(path, _last_fold(df.sparkSession, path)), batch_id)


def changelog_sink(stream: DataFrame, path: str, checkpoint: str, query_name: str,
                   available_now: bool, schema: str, keys: list[str],
                   fold_every: int = FOLD_EVERY,
                   after: Callable[[DataFrame, int], None] | None = None) -> StreamingQuery:
    """Run an update-mode aggregate, appending each micro-batch's changed rows to a changelog.

    Every ``fold_every`` batches the changelog is folded into the last row of every key. Later batches
    go to a folder of their own, so neither the rows nor the folders that readers of the current state
    go through grow with the age of the stream. ``after`` is called with every micro-batch's number and
    its changed rows as written.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        written = write_changes(batch, path, batch_id)
        if after is not None:
            after(batch.sparkSession.read.schema(schema).parquet(written), batch_id)
        if batch_id % fold_every == fold_every - 1:
            fold_changelog(batch.sparkSession, path, schema, keys, batch_id)

    writer = (stream.writeStream.queryName(query_name).outputMode("update")
              .option("checkpointLocation", checkpoint).foreachBatch(sink))
    return with_trigger(writer, available_now).start()


def fold_changelog(spark: SparkSession, path: str, schema: str, keys: list[str],
                   batch_id: int) -> None:
    """Write the last row of every key up to a finished batch, then log that folder as complete."""
    changes = read_changelog(spark, path, schema)
    values = [name for name in changes.columns if name not in keys]
    folder = f"{_folds(path)}/rows-{uuid.uuid4().hex}"
    final_state(changes, keys, values).write.parquet(folder)
    (spark.createDataFrame([(folder, batch_id)], "folder STRING, upto BIGINT").coalesce(1)
     .write.mode("append").parquet(f"{_folds(path)}/log"))


def _folds(path: str) -> str:
    return f"{path.rstrip('/')}-folded"


def _last_fold(spark: SparkSession, path: str) -> Row | None:
    """Folder and last batch of the newest fold. The log has a row per fold."""
    log = read_parquet(spark, f"{_folds(path)}/log", "folder STRING, upto BIGINT", absent_ok=True)
    return log.orderBy(F.desc("upto")).first()


def _current(path: str, fold: Row | None) -> str:
    """The folder of the batches since a fold."""
    return f"{path.rstrip('/')}/since={fold['upto'] + 1 if fold else 0}"


def read_changelog(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Changelog rows with their ``batch_id``: those last folded and all of later batches.

    Empty before the first batch.
    """
    schema = f"{schema}, batch_id BIGINT"
    last = _last_fold(spark, path)
    changes = read_parquet(spark, _current(path, last), schema, absent_ok=True)
    if last is None:
        return changes
    folded = read_parquet(spark, last["folder"], schema)
    return folded.unionByName(changes.where(F.col("batch_id") > last["upto"]))


def final_state(changes: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """The last emitted value of every key across the changelog."""
    last = F.max_by(F.struct(*values), F.col("batch_id"))
    return changes.groupBy(*keys).agg(last.alias("v")).select(*keys, *[f"v.{c}" for c in values])


def run(query: StreamingQuery, timeout_s: float | None = None) -> None:
    """Wait for an available-now query to finish, surfacing its failure."""
    query.awaitTermination(timeout_s)
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))

