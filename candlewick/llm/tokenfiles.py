"""Token ids of documents in binary files that a training job can read at any place.

Documents are sorted by key, encoded, and written one after another. A file holds, in this order and as
little-endian 64-bit integers:

- blocks of up to ``BLOCK`` ids, each the words of ``packing.pack`` and then its escaped values
- a row per block: its offset in bytes, its words, its escaped values, its ids
- a row per document: whether it has a key, the key, its ids
- the numbers of blocks and of documents

So a reader finds the blocks of any stretch of ids from the table of blocks and unpacks only these. A
table of the finished files tells their order. Files of tasks that failed aren't in it.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candlewick.llm import tables
from candlewick.llm.packing import pack, unpack
from candlewick.llm.parts import text_encoder
from candlewick.session import fresh_dir

BLOCK = 1 << 16
FILE_IDS = 1 << 27
IDS_AT_ONCE = 1 << 20
FILES_SCHEMA = "part int, number int, path string, documents long, ids long"


class TokenWriter:
    """Writes one file; ``close`` returns its numbers of documents and ids."""

    def __init__(self, folder: str):
        files, path = fs.FileSystem.from_uri(folder)
        files.create_dir(path, recursive=True)
        name = f"{uuid.uuid4().hex}.ids"
        self.path = f"{folder}/{name}"
        self._out = files.open_output_stream(f"{path}/{name}")
        self._waiting: list[np.ndarray] = []
        self._held = self.ids = 0
        self._blocks: list[tuple[int, int, int, int]] = []
        self._documents: list[tuple[int, int, int]] = []

    def add(self, key: int | None, ids: np.ndarray) -> None:
        self._documents.append((key is not None, key or 0, len(ids)))
        self._waiting.append(ids)
        self._held += len(ids)
        self.ids += len(ids)
        if self._held >= BLOCK:
            self._write_blocks(BLOCK)

    def _write_blocks(self, least: int) -> None:
        ids = np.concatenate(self._waiting)
        at = 0
        while len(ids) - at >= least:
            block = ids[at:at + BLOCK]
            words, escaped = pack(block)
            self._blocks.append((self._out.tell(), len(words), len(escaped), len(block)))
            self._out.write(words.astype("<u8").tobytes() + escaped.astype("<u8").tobytes())
            at += len(block)
        self._waiting, self._held = [ids[at:]], len(ids) - at

    def close(self) -> tuple[int, int]:
        while self._held:
            self._write_blocks(1)
        for table in (self._blocks, self._documents, [(len(self._blocks), len(self._documents))]):
            self._out.write(np.array(table, dtype="<i8").tobytes())
        self._out.close()
        return len(self._documents), self.ids


class TokenFile:
    """A written file, open for reading at any place."""

    def __init__(self, path: str):
        files, place = fs.FileSystem.from_uri(path)
        self._in = files.open_input_file(place)
        size = self._in.size()
        blocks, documents = self._numbers(size - 16, 2)
        table = self._numbers(size - 16 - documents * 24 - blocks * 32, blocks * 4 + documents * 3)
        self.blocks = table[:blocks * 4].reshape(-1, 4)
        self.documents = table[blocks * 4:].reshape(-1, 3)
        self.block_ends = np.cumsum(self.blocks[:, 3])
        self.ends = np.cumsum(self.documents[:, 2])

    def _numbers(self, offset: int, count: int, kind: str = "<i8") -> np.ndarray:
        return np.frombuffer(self._in.read_at(count * 8, offset), kind)

    def ids(self, start: int, stop: int) -> np.ndarray:
        """The ids from place ``start`` up to ``stop``."""
        if start >= stop:
            return np.zeros(0, np.uint64)
        first = int(np.searchsorted(self.block_ends, start, side="right"))
        last = int(np.searchsorted(self.block_ends, stop, side="left"))
        found = []
        for offset, words, escaped, size in self.blocks[first:last + 1].tolist():
            values = self._numbers(offset, words + escaped, "<u8")
            found.append(unpack(values[:words], values[words:], size))
        skipped = int(self.block_ends[first] - self.blocks[first, 3])
        return np.concatenate(found)[start - skipped:stop - skipped]

    def rows(self) -> Iterator[tuple[list[int | None], list[int], list[bytes]]]:
        """All documents in lists of about ``IDS_AT_ONCE`` ids: keys, places and packed ids."""
        first = 0
        while first < len(self.ends):
            begin = int(self.ends[first] - self.documents[first, 2])
            last = max(first + 1, int(np.searchsorted(self.ends, begin + IDS_AT_ONCE, side="right")))
            ends = self.ends[first:last]
            starts = (ends - self.documents[first:last, 2]).tolist()
            ids = self.ids(begin, int(ends[-1])).astype("<u4").tobytes()
            yield ([key if known else None for known, key, _ in self.documents[first:last].tolist()],
                   starts, [ids[(a - begin) * 4:(b - begin) * 4] for a, b in zip(starts, ends.tolist())])
            first = last


def write_tokens(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int,
                 key: str = "doc_id", text: str = "text") -> None:
    """Encode every text, end it with ``end_id``, and write the ids in order of ``key`` to ``folder``.

    Nulls come first, and a null text is empty. Rows that share a key are ordered by a hash of their
    text, so that a key which many rows share spreads over several tasks.
    """
    with open(tokenizer_path, "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(shared.value)
        end = np.array([end_id], "<u4").tobytes()
        part, number, out = TaskContext.get().partitionId(), 0, None

        def finish() -> pa.RecordBatch:
            documents, ids = out.close()
            return pa.RecordBatch.from_pydict(
                {"part": [part], "number": [number], "path": [out.path], "documents": [documents],
                 "ids": [ids]}, schema=written)

        for batch in batches:
            texts = (text.as_py() or "" for text in batch.column("text"))
            for key, ids in zip(batch.column("key").to_pylist(), encoder.of_texts(texts)):
                out = out or TokenWriter(f"{folder}/ids")
                out.add(key, np.frombuffer(ids + end, "<u4"))
                if out.ids >= FILE_IDS:
                    yield finish()
                    number, out = number + 1, None
        if out:
            yield finish()

    written = pa.schema([("part", pa.int32()), ("number", pa.int32()), ("path", pa.string()),
                         ("documents", pa.int64()), ("ids", pa.int64())])
    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    order = ["key", F.xxhash64("text")]
    (rows.repartitionByRange(*order).sortWithinPartitions(*order)
     .mapInArrow(write, FILES_SCHEMA).write.parquet(f"{folder}/files"))


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of a written folder: ``key``, ``start`` (ids of all documents before it) and
    ``ids``, four bytes each."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.to_pylist():
                for keys, starts, ids in TokenFile(file["path"]).rows():
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(keys, pa.int64()),
                         pa.array([file["start"] + start for start in starts], pa.int64()),
                         pa.array(ids, pa.binary())], names=["key", "start", "ids"])

    files = spark.read.schema(FILES_SCHEMA).parquet(f"{folder}/files")
    before = F.sum("ids").over(Window.orderBy("part", "number")) - F.col("ids")  # a row per file
    return (files.select("path", before.alias("start")).repartition(max(1, files.count()))
            .mapInArrow(read, "key long, start long, ids binary"))


def document_tokens(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Write the ids of all documents to files and read them back: place, length and checksum.

    The vocabulary lies in ``folder``, by default the one that TOKENIZER_DIR names.
    """
    written = fresh_dir(spark, "token-files")
    vocabulary = os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    write_tokens(tables.read(spark, root, "documents"), written, vocabulary, end_id=2)
    return read_tokens(spark, written).select(
        F.col("key").alias("doc_id"), "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))
