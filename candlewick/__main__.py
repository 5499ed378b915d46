"""Command line for the batch and streaming jobs, with explicit input and output paths.

    python -m candlewick history --bronze B --backfill H --topic T --interval 1h --out O
    python -m candlewick compact --bronze B --backfill H --silver S --summaries M --gold G \
        --report R [--changed-since ISO]
    python -m candlewick backfill --watchlist W --history H --pages P --append A --now-ms N
    python -m candlewick ingest --messages M --quarantine Q (--topic-path T | --servers S)
    python -m candlewick bronze-stream (--topic-path T | --servers S) --watchlist W \\
        --bronze B --checkpoint C [--available-now]

Under ``spark-submit`` leave out ``--master``; the launcher supplies it.
"""

from __future__ import annotations

import argparse
import datetime as dt

from pyspark.sql import functions as F

from candlewick.functions.time import interval_seconds
from candlewick.operators import candles as C
from candlewick.operators.latest import latest_ticks
from candlewick.schemas import GOLD_SCHEMA, WATCHLIST_SCHEMA
from candlewick.session import build_session
from candlewick.sources.lake import create_gold
from candlewick.sources.messages import read_bar_pages, read_trade_messages
from candlewick.sources.store import changed_ticks, read_parquet, stored_ticks
from candlewick.sources.topic import decode_ticks, read_landed_topic, read_topic


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="candlewick", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("--master", default=None)
    sub = parser.add_subparsers(dest="command", required=True)

    h = sub.add_parser("history", help="write candles of every symbol")
    h.add_argument("--bronze", nargs="+", required=True)
    h.add_argument("--backfill", nargs="+", default=[])
    h.add_argument("--topic", help="landed topic records for the live overlay")
    h.add_argument("--interval", default="15m")
    h.add_argument("--symbol")
    h.add_argument("--out", required=True)

    c = sub.add_parser("compact", help="nightly compaction into silver and gold")
    c.add_argument("--bronze", nargs="+", required=True)
    c.add_argument("--backfill", nargs="+", default=[])
    c.add_argument("--silver", required=True)
    c.add_argument("--summaries", required=True, help="log of per-partition summaries")
    c.add_argument("--changed-since", default=None,
                   help="ISO time of the last run; only partitions with newer files are redone")
    c.add_argument("--gold", required=True)
    c.add_argument("--report", required=True)
    c.add_argument("--run-at", default=None, help="ISO time; default now")
    c.add_argument("--init-gold", help="existing gold rows to load into a new gold table")

    b = sub.add_parser("backfill", help="append missing one-minute history from landed pages")
    b.add_argument("--watchlist", required=True)
    b.add_argument("--history", nargs="+", required=True)
    b.add_argument("--pages", required=True)
    b.add_argument("--append", required=True)
    b.add_argument("--now-ms", type=int, default=None)

    i = sub.add_parser("ingest", help="validate landed trade messages and publish ticks")
    i.add_argument("--messages", required=True)
    i.add_argument("--quarantine", required=True)
    i.add_argument("--topic-path")
    i.add_argument("--servers")

    s = sub.add_parser("bronze-stream", help="stream the tick topic into bronze")
    s.add_argument("--topic-path")
    s.add_argument("--servers")
    s.add_argument("--watchlist", required=True)
    s.add_argument("--bronze", required=True)
    s.add_argument("--checkpoint", required=True)
    s.add_argument("--available-now", action="store_true")
    return parser


def _now_iso() -> str:
    return dt.datetime.now(dt.timezone.utc).isoformat()


def main(argv: list[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    spark = build_session(args.master, shuffle_partitions=None if args.master is None else 8)
    if args.command == "history":
        sec = interval_seconds(args.interval)
        symbols = [args.symbol] if args.symbol else None
        chained = C.chain(C.ohlc(stored_ticks(spark, args.bronze, args.backfill, symbols), sec))
        live = None
        if args.topic:
            decoded = decode_ticks(read_landed_topic(spark, args.topic))
            if args.symbol:
                decoded = decoded.where(F.col("symbol") == F.lit(args.symbol))
            live = latest_ticks(decoded)
        overlay = C.OVERLAY_ROLLOVER if live is not None else C.OVERLAY_NONE
        C.expand(chained, sec, live, overlay).write.mode("errorifexists").parquet(args.out)
    elif args.command == "compact":
        from candlewick.plans.compaction import compact_incremental
        if args.init_gold:
            create_gold(read_parquet(spark, args.init_gold, GOLD_SCHEMA), args.gold)
        new_ticks = None
        if args.changed_since:
            since = dt.datetime.fromisoformat(args.changed_since.replace("Z", "+00:00"))
            new_ticks = changed_ticks(spark, args.bronze, args.backfill,
                                      int(since.timestamp() * 1000))
        ticks = stored_ticks(spark, args.bronze, args.backfill, skip_unreadable=False)
        compact_incremental(spark, ticks, new_ticks, args.silver, args.summaries, args.gold,
                            args.report, args.run_at or _now_iso())
    elif args.command == "backfill":
        from candlewick.plans.backfill import landed, run_backfill
        configured = (read_parquet(spark, args.watchlist, WATCHLIST_SCHEMA)
                      .select(F.upper("symbol").alias("symbol")).distinct())
        now_ms = args.now_ms or int(dt.datetime.now(dt.timezone.utc).timestamp() * 1000)
        run_backfill(spark, configured, args.history, landed(read_bar_pages(spark, args.pages)),
                     args.append, now_ms)
    elif args.command == "ingest":
        from candlewick.plans.ingest import ingest
        ingest(spark, read_trade_messages(spark, args.messages), args.quarantine,
               topic_path=args.topic_path, bootstrap_servers=args.servers)
    elif args.command == "bronze-stream":
        from candlewick.streaming import bronze
        records = (read_topic(spark, args.servers) if args.servers
                   else read_landed_topic(spark, args.topic_path, streaming=True))
        configured = (read_parquet(spark, args.watchlist, WATCHLIST_SCHEMA)
                      .select(F.upper("symbol").alias("symbol")).distinct())
        query = bronze.start(records, configured, args.bronze, args.checkpoint,
                             available_now=args.available_now)
        query.awaitTermination()
        if query.exception() is not None:
            raise RuntimeError(str(query.exception()))


if __name__ == "__main__":
    main()
