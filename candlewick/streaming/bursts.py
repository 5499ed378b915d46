"""When each symbol trades and when it falls silent, followed from the tick topic.

A late tick can join two bursts long past, so none may be closed for good. The stream therefore keeps
a small summary per symbol and five minutes, and bursts are read off these summaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from candlewick.operators import bursts as B
from candlewick.operators.latest import counting
from candlewick.session import fresh_dir
from candlewick.sources.store import table_path
from candlewick.sources.topic import decode_ticks, read_landed_topic
from candlewick.streaming.common import changelog_sink, final_state, read_changelog, run, write_batch

SLOT_SCHEMA = "symbol STRING, slot BIGINT, first_ms BIGINT, last_ms BIGINT, records BIGINT"
BURST_COLUMNS = ["symbol", "start_ms", "end_ms", "records", "silence_ms"]


def start(records: DataFrame, out: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Start following bursts: summaries go to ``out``/slots, and the bursts that a micro-batch changed
    to a folder of their own in ``out``/changed.

    A changed burst replaces all earlier ones of its symbol that lie within it.
    """
    def emit(changed: DataFrame, batch_id: int) -> None:
        spark = changed.sparkSession
        known = _current_slots(spark, out).join(changed.select("symbol").distinct(), "symbol", "left_semi")
        marked = known.join(changed.select("symbol", "slot", F.lit(True).alias("new")),
                            ["symbol", "slot"], "left")
        found = B.bursts(marked.withColumn("changed", F.col("new").isNotNull()))
        write_batch(found.where("changed").select(BURST_COLUMNS), f"{out}/changed", batch_id)

    return changelog_sink(B.slots(counting(decode_ticks(records))), f"{out}/slots", checkpoint,
                          "trading_bursts", available_now, SLOT_SCHEMA, ["symbol", "slot"], after=emit)


def _current_slots(spark: SparkSession, out: str) -> DataFrame:
    return final_state(read_changelog(spark, f"{out}/slots", SLOT_SCHEMA), ["symbol", "slot"],
                       ["first_ms", "last_ms", "records"])


def current_bursts(spark: SparkSession, out: str) -> DataFrame:
    """All bursts as far as the stream has read."""
    return B.bursts(_current_slots(spark, out).withColumn("changed", F.lit(False))).select(BURST_COLUMNS)


def stream_trading_bursts(spark: SparkSession, root: str) -> DataFrame:
    """Follow the landed topic to its end; return every burst with the silence before it."""
    out = fresh_dir(spark, "burst-stream")
    records = read_landed_topic(spark, table_path(root, "tick_topic"), streaming=True)
    run(start(records, out, f"{out}/checkpoint", available_now=True))
    return current_bursts(spark, out)
