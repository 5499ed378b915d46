"""How the wording of each source differs from its language and from the language's other sources.

A first pass counts in how many documents each term stands. The terms kept are sorted, and each stretch
of them is built into a transducer that knows their order. A second pass streams the texts through the
transducers and counts terms by place, without handling a term as text again. All shares are whole
numbers: parts in a thousand million, rounded down.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candlewick.llm import tables
from candlewick.llm.transducer import Transducer
from candlewick.session import fresh_dir

TERM = re.compile(rb"[a-z\x80-\xff]+")  # of texts whose letters A to Z are lower-cased
IN_TERM = np.zeros(256, bool)
IN_TERM[[*range(0x61, 0x7B), *range(0x80, 0x100)]] = True
SMALL = np.arange(256, dtype=np.uint8)
SMALL[0x41:0x5B] += 0x20

COUNTED_TERMS = 500_000  # held by a task before it passes their counts on
PART_TERMS = 100_000  # terms of a transducer, about
PASS_BYTES = 128 << 20  # transducers that one pass over the texts uses
TEXT_BYTES = 4 << 20  # text looked up at once
CELLS = 1 << 16  # shares that are compared at once,
MOST_CELLS = 1 << 24  # or more where a language has many sources

VOCABULARY = "language string, part int, place int, term binary, transducer binary"


def texts_by_source(docs: DataFrame, text: str = "text", language: str = "lang",
                    source: str = "source") -> DataFrame:
    """Text, language and source of every document; a null counts as an empty string."""
    return docs.select(*[F.coalesce(F.col(column).cast("string"), F.lit("")).alias(name)
                         for name, column in (("text", text), ("language", language),
                                              ("source", source))])


def documents_with_term(texts: DataFrame) -> DataFrame:
    """In how many documents of each language every term stands: language, term, documents."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: defaultdict[str, Counter] = defaultdict(Counter)

        def counted() -> Iterator[pa.RecordBatch]:
            for language, terms in found.items():
                yield pa.RecordBatch.from_arrays(
                    [pa.array([language] * len(terms), pa.string()), pa.array(terms, pa.binary()),
                     pa.array(terms.values(), pa.int64())], names=["language", "term", "documents"])
            found.clear()

        for batch in batches:
            for language, text in zip(batch.column("language").to_pylist(), batch.column("text")):
                found[language].update(set(TERM.findall(text.as_buffer().to_pybytes().lower())))
            if sum(map(len, found.values())) > COUNTED_TERMS:
                yield from counted()
        yield from counted()

    return (texts.select("language", "text")
            .mapInArrow(count, "language string, term binary, documents long")
            .groupBy("language", "term").agg(F.sum("documents").alias("documents")))


def build_vocabulary(terms: DataFrame, path: str) -> DataFrame:
    """Write distinct (language, term) rows in order, with their ``place`` in their part of the list.

    The row of a part's first term carries the transducer of the part.
    """
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lists: defaultdict[str, list[bytes]] = defaultdict(list)
        for batch in batches:
            for language, term in zip(*[column.to_pylist() for column in batch.columns]):
                lists[language].append(term)
        for language, listed in lists.items():
            size = len(listed)
            dumped = [Transducer.build(listed).dump()] + [None] * (size - 1)
            yield pa.RecordBatch.from_arrays(
                [pa.array([language] * size), pa.array(range(size), pa.int32()),
                 pa.array(listed, pa.binary()), pa.array(dumped, pa.binary())],
                names=["language", "place", "term", "transducer"])

    parts = max(1, -(-terms.count() // PART_TERMS))
    (terms.select("language", "term").repartitionByRange(parts, "language", "term")
     .sortWithinPartitions("language", "term")
     .mapInArrow(build, "language string, place int, term binary, transducer binary")
     .withColumn("part", F.spark_partition_id()).write.parquet(path))
    return terms.sparkSession.read.schema(VOCABULARY).parquet(path)


def part_list(vocabulary: DataFrame) -> list[dict]:
    """Every part in order with its size in bytes, the number of terms before it and the pass it is
    used in; one row per ``PART_TERMS`` terms."""
    rows = (vocabulary.groupBy("language", "part")
            .agg(F.count("*").alias("terms"), F.sum(F.octet_length("transducer")).alias("bytes"))
            .orderBy("language", "part").collect())
    parts, before, held, number = [], Counter(), 0, 0
    for row in rows:
        held += row["bytes"]
        if held > PASS_BYTES and parts:
            held, number = row["bytes"], number + 1
        parts.append({"language": row["language"], "part": row["part"], "pass": number,
                      "first": before[row["language"]]})
        before[row["language"]] += row["terms"]
    return parts


def _spans(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Lower-cased bytes of the texts, and of every term in them the start, the end and the row."""
    texts = pa.concat_arrays([texts.cast(pa.large_binary())])
    offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
    size = int(offsets[-1] - offsets[0])
    if not size:
        none = np.zeros(0, np.int64)
        return np.zeros(0, np.uint8), none, none, none
    data = SMALL[np.frombuffer(texts.buffers()[2], np.uint8, size, int(offsets[0]))]
    offsets = offsets - offsets[0]
    inside = IN_TERM[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < size)]  # terms end where a text does
    opens[edges] = inside[edges]
    closes[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(opens)
    return data, starts, np.flatnonzero(closes) + 1, np.searchsorted(offsets, starts, "right") - 1


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The batch in pieces of about ``TEXT_BYTES`` of text."""
    sizes = np.array([len(text.as_buffer()) for text in batch.column("text")])
    piece = (np.cumsum(sizes) - sizes) // TEXT_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(piece)) + 1).tolist(), len(sizes)]
    for start, end in zip(cuts, cuts[1:]):
        yield batch.slice(start, end - start)


def count_terms(texts: DataFrame, vocabulary: DataFrame, parts: list[dict]) -> DataFrame:
    """Occurrences of every kept term by source: language, source, place in the language's list, n.

    The texts are read once for every ``PASS_BYTES`` of transducers.
    """
    spark = texts.sparkSession
    dumped = (vocabulary.where(F.col("transducer").isNotNull())
              .select("language", "part", "transducer"))
    counted = None
    for number in range(max((part["pass"] for part in parts), default=0) + 1):
        firsts = {(part["language"], part["part"]): part["first"]
                  for part in parts if part["pass"] == number}
        chosen = dumped.where(F.col("part").isin([part for _, part in firsts])).collect()
        shared = spark.sparkContext.broadcast([
            (language, firsts[language, part], bytes(transducer))
            for language, part, transducer in chosen if (language, part) in firsts])
        found = texts.mapInArrow(_counter(shared), "language string, source string, place int, n long")
        counted = found if counted is None else counted.unionByName(found)
    return counted.groupBy("language", "source", "place").agg(F.sum("n").alias("n"))


def _counter(shared):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        loaded = [(language, first, Transducer.load(dumped))
                  for language, first, dumped in shared.value]
        for batch in (piece for whole in batches if len(whole) for piece in _slices(whole)):
            data, starts, ends, rows = _spans(batch.column("text"))
            languages = batch.column("language").dictionary_encode()
            sources = batch.column("source").dictionary_encode()
            spoken = languages.indices.to_numpy()[rows]
            source = sources.indices.to_numpy()[rows].astype(np.int64)
            numbers = {name: i for i, name in enumerate(languages.dictionary.to_pylist())}
            for language, first, transducer in loaded:
                mine = np.flatnonzero(spoken == numbers.get(language, -1))
                places = transducer.places(data, starts[mine], ends[mine])
                known = places >= 0
                cells, n = np.unique(source[mine[known]] << 32 | places[known] + first,
                                     return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([language] * len(cells), pa.string()),
                     sources.dictionary.take(pa.array(cells >> 32)),
                     pa.array(cells & 0xFFFFFFFF).cast(pa.int32()), pa.array(n, pa.int64())],
                    names=["language", "source", "place", "n"])

    return count


def share(count: Column, total: Column, terms: Column) -> Column:
    """1 + floor(10^9 (count + 5) / (total + 5 terms)), exact for any count."""
    parts = (count + 5).cast("decimal(20,0)") * F.lit(10**9).cast("decimal(10,0)")
    return F.call_function("div", parts, (total + 5 * terms).cast("decimal(20,0)")) + 1


def compare_sources(groups: DataFrame, counts: DataFrame) -> DataFrame:
    """Sum of the differences of all shares between every two sources of a language.

    ``groups`` has language, source, total and the language's number of ``terms``. Shares are
    laid side by side for a stretch of terms at a time, so no task holds a whole language.
    """
    sources = F.count("*").over(Window.partitionBy("language"))
    width = F.least(F.greatest(F.lit(CELLS) / sources, sources), F.lit(MOST_CELLS) / sources)
    wide = groups.withColumn("width", F.greatest(width.cast("int"), F.lit(1)))
    absent = F.when(F.col("terms") > 0, share(F.lit(0), F.col("total"), F.col("terms")))
    last = F.greatest(F.ceil(F.col("terms") / F.col("width")).cast("int") - 1, F.lit(0))
    frames = wide.select(
        "language", "source", F.explode(F.sequence(F.lit(0), last)).alias("stretch"),
        F.lit(None).cast("int").alias("place"), F.coalesce(absent, F.lit(0)).alias("share"),
        "width", "terms")
    keyed = tables.hint_small(tables.settle(wide))
    shares = counts.join(keyed, ["language", "source"]).select(
        "language", "source", F.floor(F.col("place") / F.col("width")).cast("int").alias("stretch"),
        F.pmod("place", "width").alias("place"),
        share(F.col("n"), F.col("total"), F.col("terms")).alias("share"), "width", "terms")

    def compare(group: pa.Table) -> pa.Table:
        place, value = group["place"].to_numpy(), group["share"].to_numpy()
        encoded = pa.concat_arrays(group["source"].chunks).dictionary_encode()
        source, names = encoded.indices.to_numpy(), encoded.dictionary
        width, terms = group["width"][0].as_py(), group["terms"][0].as_py()
        columns = min(width, terms - group["stretch"][0].as_py() * width)
        frame = np.isnan(place.astype(float))
        grid = np.zeros((len(names), columns), np.int64)
        grid[source[frame]] = value[frame][:, None]
        grid[source[~frame], place[~frame].astype(np.int64)] = value[~frame]
        apart = np.stack([np.abs(grid - row).sum(axis=1) for row in grid])
        one, other = np.nonzero(~np.eye(len(names), dtype=bool))
        return pa.table({"language": pa.array([group["language"][0].as_py()] * len(one), pa.string()),
                         "source": names.take(pa.array(one)), "item": names.take(pa.array(other)),
                         "value": apart[one, other]})

    return (frames.unionByName(shares).groupBy("language", "stretch")
            .applyInArrow(compare, "language string, source string, item string, value long")
            .groupBy("language", "source", "item").agg(F.sum("value").alias("value")))


def marked_terms(groups: DataFrame, counts: DataFrame, vocabulary: DataFrame, parts: list[dict],
                 most: int = 50) -> DataFrame:
    """The terms whose share in a source is furthest above that in its language, ``most`` per source.

    Of equal differences, the term that comes first in the sorted list is first.
    """
    spark = counts.sparkSession
    keyed = tables.hint_small(tables.settle(groups.withColumn(
        "all_total", F.sum("total").over(Window.partitionBy("language")))))
    every = counts.withColumn("all_n", F.sum("n").over(Window.partitionBy("language", "place")))
    above = (every.join(keyed, ["language", "source"])
             .select("language", "source", "place",
                     (share(F.col("n"), F.col("total"), F.col("terms"))
                      - share(F.col("all_n"), F.col("all_total"), F.col("terms"))).alias("value"))
             .where("value > 0"))
    order = Window.partitionBy("language", "source").orderBy(F.desc("value"), "place")
    top = tables.hint_small(tables.settle(
        above.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)))
    firsts = spark.createDataFrame([(part["language"], part["part"], part["first"]) for part in parts],
                                   "language string, part int, first int")
    named = vocabulary.join(F.broadcast(firsts), ["language", "part"]).select(
        "language", (F.col("first") + F.col("place")).alias("place"), "term")
    return top.join(named, ["language", "place"]).select(
        "language", "source", F.col("term").cast("string").alias("item"), "value", "rank")


def audit_sources(docs: DataFrame, least_documents: int = 30, most: int = 50, text: str = "text",
                  language: str = "lang", source: str = "source") -> DataFrame:
    """Compare the wording of every source with its language and with the language's other sources.

    Terms are runs of the letters A to Z, which are lower-cased, and of all characters beyond ASCII.
    Those in at least ``least_documents`` documents of a language count. Returns language, source, part,
    item, value and rank: part ``pair`` has every other source by the sum of all differences, part
    ``term`` the ``most`` terms that the source uses more than its language.
    """
    spark = docs.sparkSession
    texts = texts_by_source(docs, text, language, source)
    folder = fresh_dir(spark, "divergence")
    vocabulary = build_vocabulary(tables.settle(
        documents_with_term(texts).where(F.col("documents") >= least_documents)),
        f"{folder}/vocabulary")
    parts = part_list(vocabulary)
    count_terms(texts, vocabulary, parts).write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")
    kept = vocabulary.groupBy("language").agg(F.count("*").alias("terms"))
    groups = tables.settle(
        texts.select("language", "source").distinct()
        .join(counts.groupBy("language", "source").agg(F.sum("n").alias("total")),
              ["language", "source"], "left").join(kept, "language", "left")
        .select("language", "source", F.coalesce("total", F.lit(0)).alias("total"),
                F.coalesce("terms", F.lit(0)).alias("terms")))
    pairs = compare_sources(groups, counts)
    order = Window.partitionBy("language", "source").orderBy(F.desc("value"), "item")
    columns = ["language", "source", "part", "item", "value", "rank"]
    return (pairs.withColumn("part", F.lit("pair")).withColumn("rank", F.row_number().over(order))
            .select(columns)
            .unionByName(marked_terms(groups, counts, vocabulary, parts, most)
                         .withColumn("part", F.lit("term")).select(columns)))


def document_sources(spark: SparkSession, root: str) -> DataFrame:
    """Wording of the documents' sources compared within each language."""
    return audit_sources(tables.read(spark, root, "documents")).withColumnRenamed("language", "lang")
