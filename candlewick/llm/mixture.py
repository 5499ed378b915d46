"""Mixing sources to target weights without sorting the rows.

Every row has a hash. A source's words are summed by the leading bits of the hash, and the running
total shows in which bucket the budget runs out. Only that bucket is summed again by the next bits,
until it is down to single rows. The hash where the budget ends is the source's threshold: rows
below it are taken once more than the rows above it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candlewick.llm import tables

WORD = r"[^\x20\x09-\x0D]+"
LEVEL_BITS = 12
LEVELS = 4
SEED = 7_919


def row_hash(key: Column, seed: int = SEED) -> Column:
    """A repeatable hash of 48 bits."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), key), 64 - LEVEL_BITS * LEVELS)


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float,
                   most_repeats: float) -> DataFrame:
    """Words to take from each source, given (source, source_size) with one row per source.

    Sources take ``weights`` in turn by name, null last. Together they get ``share`` of all words.
    No source gives more than ``most_repeats`` times its size; what it can't give goes to the others
    by weight. In order of size per weight, the sources that reach their limit come first, so
    running sums find the common level of the rest.
    """
    every = Window.partitionBy(F.lit(0))
    named = every.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(named) - 1, F.lit(len(weights)))
    limited = (sizes
               .withColumn("weight", F.array(*map(F.lit, map(float, weights)))[turn])
               .withColumn("most", F.col("source_size") * F.lit(float(most_repeats)))
               .withColumn("reached_at", F.col("most") / F.col("weight")))
    rising = every.orderBy("reached_at", F.col("source").asc_nulls_last())
    left = (F.sum("source_size").over(every) * share
            - F.sum("most").over(rising) + F.col("most"))
    free = F.sum("weight").over(every) - F.sum("weight").over(rising) + F.col("weight")
    levels = limited.withColumn("level", left / free)
    common = F.max(F.when(F.col("level") <= F.col("reached_at"), F.col("level"))).over(every)
    return levels.select(
        "source", "source_size",
        F.least("most", F.coalesce(common * F.col("weight"), F.col("most"))).alias("target"))


def mixture(rows: DataFrame, weights: Sequence[float], share: float = 1.0,
            most_repeats: float = 2.0) -> DataFrame:
    """Per source: source_size, target, and how to take it: ``repeats`` and ``threshold``.

    ``rows`` has source, size and hash (see ``row_hash``). Each row is taken ``repeats`` times, and
    once more if its hash is below ``threshold``. Rows with equal hashes are taken alike.
    """
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes, weights, share, most_repeats)
    repeats = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size")))
    state = tables.settle(
        targets.withColumn("repeats", F.coalesce(repeats, F.lit(0)).cast("long"))
        .withColumn("budget", F.col("target") - F.col("repeats") * F.col("source_size"))
        .withColumn("prefix", F.lit(0).cast("long")))
    for level in range(1, LEVELS + 1):
        shift = LEVEL_BITS * (LEVELS - level)
        open_bucket = tables.hint_small(state.select(
            F.col("source").alias("of"), "budget", "prefix"))
        sums = (rows.join(open_bucket, F.col("source").eqNullSafe(F.col("of"))
                          & (F.shiftright("hash", shift + LEVEL_BITS) == F.col("prefix")))
                .groupBy("of", "budget", F.shiftright("hash", shift).alias("bucket"))
                .agg(F.sum("size").alias("words")))
        running = F.sum("words").over(Window.partitionBy("of").orderBy("bucket"))
        ends = (sums.withColumn("after", F.col("budget") - running)
                .where("after < 0").groupBy("of")
                .agg(F.min(F.struct("bucket", (F.col("after") + F.col("words")).alias("budget"),
                                    "words")).alias("end")))
        # A source whose open bucket holds no more than its budget takes that bucket whole.
        full = (F.col("prefix") + 1) * (1 << LEVEL_BITS)
        state = tables.settle(
            state.join(ends, F.col("source").eqNullSafe(F.col("of")), "left")
            .select("source", "source_size", "target", "repeats",
                    F.coalesce("end.budget", F.lit(0.0)).alias("budget"),
                    F.coalesce("end.bucket", full).alias("prefix"),
                    F.coalesce("end.words", F.lit(0)).alias("words")))
    nearer = (F.col("budget") * 2 > F.col("words")).cast("long")  # the last row, if it comes closer
    # Without a remaining budget, not even a row without words is taken once more.
    spent = (F.col("source_size") > 0) & (F.col("target") <= F.col("repeats") * F.col("source_size"))
    return state.select("source", "source_size", "target", "repeats",
                        F.when(spent, F.lit(0)).otherwise(F.col("prefix") + nearer).alias("threshold"))


def measured(docs: DataFrame, key: str = "doc_id", text: str = "text",
             source: str = "source") -> DataFrame:
    """Key, source, size in words (0 for a null text) and hash of every document."""
    return docs.select(
        F.col(key).alias("key"), F.col(source).alias("source"),
        F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        row_hash(F.col(key)).alias("hash"))


def copies(hashed: Column) -> Column:
    """How often the mixture takes a row, beside its source's ``repeats`` and ``threshold``."""
    return F.col("repeats") + (hashed < F.col("threshold")).cast("long")


def mix(docs: DataFrame, weights: Sequence[float], share: float = 1.0, most_repeats: float = 2.0,
        key: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """The mixture itself: each document as often as it is taken, all columns unchanged.

    Null sources form one source. A document without words follows its hash like any other, and is
    never taken more than ``most_repeats`` times.
    """
    plan = mixture(tables.settle(measured(docs, key, text, source)), weights, share, most_repeats)
    plan = tables.hint_small(tables.settle(plan.select(
        F.col("source").alias("mixed_source"), "repeats", "threshold")))
    whole = docs.select(F.struct("*").alias("document"), F.col(source).alias("of"),
                        row_hash(F.col(key)).alias("hash"))
    return (whole.join(plan, F.col("of").eqNullSafe(F.col("mixed_source")))
            .where(copies(F.col("hash")) > 0)
            .select("document", F.explode(F.sequence(F.lit(1), copies(F.col("hash")))).alias("copy"))
            .select("document.*"))


def document_mixture(spark: SparkSession, root: str) -> DataFrame:
    """Words taken from every document when sources weigh 5, 2 and 1 in turn, at 1.5 times all."""
    rows = tables.settle(measured(tables.read(spark, root, "documents")))
    plan = tables.hint_small(tables.settle(
        mixture(rows, weights=(5, 2, 1), share=1.5).withColumnRenamed("source", "of")))
    return (rows.join(plan, F.col("source").eqNullSafe(F.col("of")))
            .select(F.col("key").alias("doc_id"), "size", "source_size", "target",
                    (F.col("size") * copies(F.col("hash"))).alias("taken")))
