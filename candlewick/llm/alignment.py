"""Alignment of two tokenizers' tokens over the same text.

Tokens of both are intervals of bytes. Sorted by start, with the furthest end so far, they fall into
groups that break wherever a token starts at or behind that end: both tokenizers end a token there.
Within a group, tokens that overlap are paired. Pairs that end together are links, and how often the
corpus links two ids tells which token of one vocabulary stands for a token of the other.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from candlewick.llm import tables
from candlewick.llm.parts import ByteLevelTokenizer, KnownParts
from candlewick.session import fresh_dir


def coalesce(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The group of each interval, numbered by position; intervals that overlap share a group."""
    order = np.lexsort((ends, starts))
    furthest = np.maximum.accumulate(ends[order])
    breaks = np.ones(len(order), np.int64)
    breaks[1:] = starts[order][1:] >= furthest[:-1]
    groups = np.empty(len(order), np.int64)
    groups[order] = np.cumsum(breaks) - 1
    return groups


def overlaps(starts_a: np.ndarray, ends_a: np.ndarray, starts_b: np.ndarray,
             ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions (i, j) of all intervals of A and B that overlap; each side is sorted and disjoint."""
    first = np.searchsorted(ends_b, starts_a, side="right")
    counts = np.searchsorted(starts_b, ends_a, side="left") - first
    i = np.repeat(np.arange(len(starts_a)), counts)
    within = np.arange(len(i)) - np.repeat(np.cumsum(counts) - counts, counts)
    return i, first[i] + within


def piece_tokens(pieces: SentencePieceProcessor) -> list[bytes]:
    """The bytes of each id of a piece vocabulary."""
    return [bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i)
            else pieces.id_to_piece(i).replace("▁", " ").encode()
            for i in range(pieces.get_piece_size())]


def possible_links(a: list[bytes], b: list[bytes]) -> np.ndarray:
    """Sorted keys ``id of A * size of B + id of B`` of all tokens that can end together.

    One of the two is then the end of the other. So there are never more keys than the vocabularies
    have bytes, times the ids that share their bytes, however large the corpus is.
    """
    by_bytes: tuple[dict, dict] = defaultdict(list), defaultdict(list)
    for ids, tokens in zip(by_bytes, (a, b)):
        for token_id, token in enumerate(tokens):
            ids[token].append(token_id)
    ends_in_b = {i * len(b) + j for i, token in enumerate(a) for cut in range(len(token))
                 for j in by_bytes[1].get(token[cut:], ())}
    ends_in_a = {i * len(b) + j for j, token in enumerate(b) for cut in range(len(token))
                 for i in by_bytes[0].get(token[cut:], ())}
    return np.array(sorted(ends_in_b | ends_in_a), dtype=np.int64)


class PartAligner:
    """Aligns parts of texts that begin with a space or line break."""

    def __init__(self, byte_level: bytes, piece_model: bytes, keys: np.ndarray):
        self.a = ByteLevelTokenizer(byte_level, plain=True)
        self.b = SentencePieceProcessor(model_proto=piece_model)
        self.tokens_b = piece_tokens(self.b)
        self.sizes_a = np.array(list(map(len, self.a.tokens())))
        self.sizes_b = np.array(list(map(len, self.tokens_b)))
        self.keys = keys

    def _pieces(self, parts: list[str]) -> list[list[int]]:
        """Ids of B. It puts a space before every text, but not before an empty one."""
        alone = [self.b.piece_to_id("▁")]
        found = self.b.encode([part[1:] if part[0] == " " else part for part in parts], num_threads=1)
        return [ids or alone if part[0] == " " else ids[1:] for part, ids in zip(parts, found)]

    def align(self, parts: list[str]) -> list[tuple | None]:
        """Per part: tokens of A and B, groups, their text, and the packed places of its links among
        ``keys``. None where B doesn't give the part's bytes back; A always does."""
        found: list[tuple | None] = [None] * len(parts)
        spelled = self.tokens_b.__getitem__
        whole = [(place, ids) for place, (part, ids) in enumerate(zip(parts, self._pieces(parts)))
                 if b"".join(map(spelled, ids)) == part.encode()]
        if not whole:
            return found
        packed = self.a.encode_all([parts[place] for place, _ in whole])
        counts_a = np.array(list(map(len, packed))) // 4
        counts_b = np.array([len(ids) for _, ids in whole])
        ids_a = np.frombuffer(b"".join(packed), "<u4").astype(np.int64)
        ids_b = np.array(list(chain.from_iterable(ids for _, ids in whole)))
        ends_a, ends_b = np.cumsum(self.sizes_a[ids_a]), np.cumsum(self.sizes_b[ids_b])
        starts_a, starts_b = ends_a - self.sizes_a[ids_a], ends_b - self.sizes_b[ids_b]
        groups = coalesce(np.concatenate([starts_a, starts_b]), np.concatenate([ends_a, ends_b]))
        i, j = overlaps(starts_a, ends_a, starts_b, ends_b)
        together = ends_a[i] == ends_b[j]
        i, j = i[together], j[together]
        links = np.searchsorted(self.keys, ids_a[i] * len(self.tokens_b) + ids_b[j]).astype("<u4").tobytes()

        count = np.arange(groups.max() + 2)
        cuts_a = np.searchsorted(groups[:len(ids_a)], count).tolist()
        cuts_b = np.searchsorted(groups[len(ids_a):], count).tolist()
        names_a, names_b = list(map(str, ids_a.tolist())), list(map(str, ids_b.tolist()))
        texts = [",".join(names_a[a:next_a]) + "|" + ",".join(names_b[b:next_b])
                 for a, next_a, b, next_b in zip(cuts_a, cuts_a[1:], cuts_b, cuts_b[1:])]
        until = np.cumsum(counts_a)
        last_group = (groups[until - 1] + 1).tolist()
        last_link = (np.searchsorted(i, until) * 4).tolist()
        for (place, _), a, b, group, next_group, link, next_link in zip(
                whole, counts_a.tolist(), counts_b.tolist(), [0, *last_group], last_group,
                [0, *last_link], last_link):
            found[place] = (a, b, next_group - group, ";".join(texts[group:next_group]),
                            links[link:next_link])
        return found


@lru_cache(maxsize=1)
def aligned_parts(byte_level: bytes, piece_model: bytes, keys: bytes) -> KnownParts[tuple | None]:
    """Aligned parts of texts, kept from task to task of a worker process."""
    return KnownParts(PartAligner(byte_level, piece_model, np.frombuffer(keys, np.int64)).align)


class Aligner:
    """Column functions that align a byte-level vocabulary (A) with a piece vocabulary (B).

    A encodes a space and the text, B the text, before which it puts a space itself. Strings of special
    tokens inside a text are plain text.
    """

    def __init__(self, spark: SparkSession, byte_level_path: str, piece_path: str):
        with open(byte_level_path, "rb") as file:
            byte_level = file.read()
        with open(piece_path, "rb") as file:
            piece_model = file.read()
        tokens_b = piece_tokens(SentencePieceProcessor(model_proto=piece_model))
        self.keys = possible_links(ByteLevelTokenizer(byte_level, plain=True).tokens(), tokens_b)
        self.ids_a, self.ids_b = np.divmod(self.keys, len(tokens_b))
        shared = spark.sparkContext.broadcast((byte_level, piece_model, self.keys.tobytes()))

        @F.pandas_udf("n_a long, n_b long, n_groups long, groups string, links binary")
        def align(blocks: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            aligner = aligned_parts(*shared.value)
            for block in blocks:
                texts = (" " + text if text else "" for text in block)
                for rows in aligner.of_texts(texts):
                    yield pd.DataFrame([_joined(parts) for parts in rows],
                                       columns=["n_a", "n_b", "n_groups", "groups", "links"])

        self._align = align

    def align(self, text: Column) -> Column:
        """A struct of token counts ``n_a`` and ``n_b``, ``n_groups``, ``groups`` and ``links``.

        ``groups`` lists the ids of each group as ``a1,a2|b1``, divided by semicolons. ``links`` packs
        one number of four bytes per link, its place among ``keys``. A null or empty text, and one that
        either vocabulary can't give back, has no tokens.
        """
        return self._align(text)

    def link_counts(self, aligned: DataFrame) -> np.ndarray:
        """How often the corpus has each of ``keys``, from a frame with a column ``links``."""
        size = len(self.keys)

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(size, np.int64)
            for batch in batches:
                links = np.frombuffer(b"".join(batch.column("links").to_pylist()), "<u4")
                total += np.bincount(links, minlength=size)
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_pydict({"place": used, "n": total[used]})

        rows = (aligned.select("links").mapInArrow(count, "place long, n long")
                .groupBy("place").agg(F.sum("n").alias("n"))).toArrow()  # at most one row per key
        counts = np.zeros(size, np.int64)
        counts[rows["place"].to_numpy()] = rows["n"].to_numpy()
        return counts


def _joined(parts: list[tuple | None]) -> tuple:
    if not parts or None in parts:
        return 0, 0, 0, "", b""
    a, b, groups, texts, links = zip(*parts)
    return sum(a), sum(b), sum(groups), ";".join(texts), b"".join(links)


def scored_links(aligned: DataFrame, aligner: Aligner) -> DataFrame:
    """Adds ``n_best`` and ``count_sum`` to rows with a column ``links``.

    ``count_sum`` adds up how often the corpus has each link's two ids linked. A link is best if no
    other id of A is linked with its id of B more often.
    """
    counts = aligner.link_counts(aligned)
    most = np.zeros(aligner.ids_b.max() + 1, np.int64)
    np.maximum.at(most, aligner.ids_b, counts)
    shared = aligned.sparkSession.sparkContext.broadcast((counts, counts == most[aligner.ids_b]))

    @F.pandas_udf("n_best long, count_sum long")
    def score(packed: pd.Series) -> pd.DataFrame:
        counts, best = shared.value
        places = [np.frombuffer(links, "<u4") for links in packed]
        return pd.DataFrame({"n_best": [int(best[row].sum()) for row in places],
                             "count_sum": [int(counts[row].sum()) for row in places]})

    return aligned.withColumn("score", score("links")).select("*", "score.*").drop("score", "links")


def document_alignment(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Both tokenizations of every document side by side, from the vocabularies in ``folder``.

    By default that is the folder which TOKENIZER_DIR names.
    """
    folder = folder or os.environ["TOKENIZER_DIR"]
    aligner = Aligner(spark, os.path.join(folder, "byte_bpe_50k.json"),
                      os.path.join(folder, "piece_bpe_32k.model"))
    found = tables.read(spark, root, "documents").select(
        "doc_id", aligner.align(F.col("text")).alias("found"))
    groups = F.col("found.groups")
    path = fresh_dir(spark, "aligned")
    found.select(
        "doc_id", "found.n_a", "found.n_b", "found.n_groups",
        (F.octet_length("found.links") / 4).cast("long").alias("n_links"),
        F.when(groups == "", "").otherwise(F.sha2(groups, 256)).alias("groups_sha256"),
        "found.links").write.parquet(path)
    return scored_links(spark.read.parquet(path), aligner)
