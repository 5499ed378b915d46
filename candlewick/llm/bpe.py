"""Byte-level BPE encoding and decoding by replaying the merges over the words of a block of text.

Texts are split into words by the vocabulary's pattern. The distinct words of a block are laid out
as one array of byte tokens with an index from each mergeable pair to the positions where it
stands. Merges are applied in rank order, each to all its positions at once, and only the pairs
beside a merged position are looked up again. Encoded words are kept for the next blocks.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.llm import tables

SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
CACHED_WORDS = 200_000
PIECE_CHARACTERS = 1_000_000


def _pieces(blocks: Iterator[pd.Series]) -> Iterator[list[str]]:
    """The texts of each block in lists of about ``PIECE_CHARACTERS``."""
    for block in blocks:
        piece: list[str] = []
        held = 0
        for text in block:
            piece.append(text or "")
            held += len(piece[-1])
            if held >= PIECE_CHARACTERS:
                yield piece
                piece, held = [], 0
        if piece:
            yield piece


class Vocabulary:
    """Token bytes by rank, and the rank that each mergeable pair of tokens becomes."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.pattern = pattern
        self.size = max(ranks.values()) + 1
        self.tokens = [b""] * self.size
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int64)
        pairs = sorted(
            (ranks[token[:cut]] * self.size + ranks[token[cut:]], rank)
            for token, rank in ranks.items() for cut in range(1, len(token))
            if token[:cut] in ranks and token[cut:] in ranks)
        self.pair_keys = np.array([key for key, _ in pairs] + [np.iinfo(np.int64).max])
        self.pair_ranks = np.array([rank for _, rank in pairs] + [-1])

    @classmethod
    def load(cls, path: str, pattern: str = SPLIT_PATTERN) -> Vocabulary:
        """Read a file with one base64 token and its rank per line."""
        with open(path, "rb") as lines:
            rows = (line.split() for line in lines)
            return cls({base64.b64decode(row[0]): int(row[1]) for row in rows if row}, pattern)

    def encode_words(self, words: list[bytes]) -> list[bytes]:
        """The ids of each non-empty word as little-endian unsigned 32-bit integers."""
        if not words:
            return []
        sizes = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        ends = np.cumsum(sizes)
        total = int(ends[-1])
        token = np.append(self.byte_ids[np.frombuffer(b"".join(words), dtype=np.uint8)], 0)
        after = np.arange(1, total + 2)
        before = np.arange(-1, total)
        after[ends - 1] = total  # position `total` stands for "no neighbour"
        before[ends - sizes] = total
        pair = np.full(total + 1, -1)
        index: dict[int, list[np.ndarray]] = {}
        waiting: list[int] = []

        def look_up(positions: np.ndarray) -> None:
            right = after[positions]
            keys = token[positions] * self.size + token[right]
            found = np.searchsorted(self.pair_keys, keys)
            ranks = np.where((self.pair_keys[found] == keys) & (right != total),
                             self.pair_ranks[found], -1)
            pair[positions] = ranks
            positions, ranks = positions[ranks >= 0], ranks[ranks >= 0]
            if not len(ranks):
                return
            order = np.argsort(ranks, kind="stable")
            positions, ranks = positions[order], ranks[order]
            cuts = np.flatnonzero(np.diff(ranks)) + 1
            starts = [0, *cuts.tolist(), len(ranks)]
            for rank, start, end in zip(ranks[starts[:-1]].tolist(), starts, starts[1:]):
                if rank not in index:
                    index[rank] = []
                    heapq.heappush(waiting, rank)
                index[rank].append(positions[start:end])

        look_up(np.arange(total))
        while waiting:
            rank = heapq.heappop(waiting)
            listed = index.pop(rank)
            left = listed[0] if len(listed) == 1 else np.concatenate(listed)
            left = np.sort(left[pair[left] == rank])
            if not len(left):
                continue
            left = left[np.append(True, left[1:] != left[:-1])]
            right = after[left]
            touching = right[:-1] == left[1:]
            if touching.any():  # in a run such as "aaa", merge from the left
                place = np.arange(len(left))
                run = np.where(np.append(False, touching), 0, place)
                left = left[(place - np.maximum.accumulate(run)) % 2 == 0]
                right = after[left]
            beyond = after[right]
            token[left] = rank
            after[left] = beyond
            before[beyond] = left
            token[right] = -1
            pair[right] = -1
            previous = before[left]
            look_up(np.concatenate([left, previous[previous != total]]))
        alive = token[:total] >= 0
        counts = np.add.reduceat(alive, ends - sizes, dtype=np.int64)
        ids = token[:total][alive].astype("<u4").tobytes()
        stops = np.cumsum(counts) * 4
        return [ids[a:b] for a, b in zip((stops - counts * 4).tolist(), stops.tolist())]

    def encode_blocks(self, blocks: Iterator[pd.Series]) -> Iterator[pd.Series]:
        """Encode every text of each block, in order; a null is an empty text.

        Results come in pieces of about ``PIECE_CHARACTERS`` of text, which bounds the memory taken.
        """
        split = regex.compile(self.pattern).findall
        known: dict[str, bytes] = {}
        for texts in _pieces(blocks):
            if len(known) > CACHED_WORDS:
                known.clear()
            rows = [split(text) for text in texts]
            new = list(set().union(*rows) - known.keys())
            known.update(zip(new, self.encode_words([word.encode() for word in new])))
            yield pd.Series([b"".join(map(known.__getitem__, words)) for words in rows],
                            dtype=object)

    def decode_blocks(self, blocks: Iterator[pd.Series]) -> Iterator[pd.Series]:
        """The bytes that each row of packed ids stands for; a null is an empty row."""
        tokens = self.tokens
        for packed in blocks:
            yield pd.Series([b"".join([tokens[i] for i in np.frombuffer(row or b"", "<u4").tolist()])
                             for row in packed], dtype=object)


class Codec:
    """Column functions that encode texts and decode ids with one vocabulary.

    Ids are packed four bytes each, little-endian. Null and empty texts give no ids. Decoding
    returns the text's UTF-8 bytes.
    """

    def __init__(self, spark: SparkSession, path: str, pattern: str = SPLIT_PATTERN):
        shared = spark.sparkContext.broadcast(Vocabulary.load(path, pattern))

        @F.pandas_udf("binary")
        def encode(blocks: Iterator[pd.Series]) -> Iterator[pd.Series]:
            yield from shared.value.encode_blocks(blocks)

        @F.pandas_udf("binary")
        def decode(blocks: Iterator[pd.Series]) -> Iterator[pd.Series]:
            yield from shared.value.decode_blocks(blocks)

        @F.pandas_udf("ids binary, bytes binary")
        def round_trip(blocks: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            for ids in shared.value.encode_blocks(blocks):
                decoded = next(shared.value.decode_blocks(iter([ids])))
                yield pd.DataFrame({"ids": ids, "bytes": decoded})

        self._encode, self._decode, self._round_trip = encode, decode, round_trip

    def encode(self, text: Column) -> Column:
        return self._encode(text)

    def decode(self, ids: Column) -> Column:
        return self._decode(ids)

    def round_trip(self, text: Column) -> Column:
        """A struct of ``ids`` and the ``bytes`` they decode to, in one pass with one worker."""
        return self._round_trip(text)


def vocabulary_path(folder: str | None = None) -> str:
    """The byte-level vocabulary in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Token count, digest of the ids and digest of the decoded bytes of every document."""
    codec = Codec(spark, vocabulary_path())
    coded = tables.read(spark, root, "documents").select(
        "doc_id", codec.round_trip(F.col("text")).alias("coded")).select("doc_id", "coded.*")
    return coded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("bytes", 256).alias("decoded_sha256"))
