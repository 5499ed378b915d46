"""Near-duplicate embeddings by cosine, found with int8 products and confirmed in full precision.

Equal vectors are counted first and compared once. The others are dealt into blocks, and every two
blocks are multiplied tile by tile, as int8 codes. Each vector carries the exact length of its rounding
error, which bounds how far a product of codes can be from the true cosine. Only pairs that may reach the
threshold within that bound are computed in double precision. Two blocks return link counts and a
smallest neighbour per vector, and hold the pairs of a few tiles at most.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.llm import tables
from candlewick.llm.components import components, roots_of

THRESHOLD = 0.95
TILE = 4096
STRIP = 1024
CONFIRMED_AT_ONCE = 65_536
BLOCK_VALUES = 1 << 22  # numbers in a block of vectors,
LEAST_BLOCKS = 16  # which is smaller where there would be too few to spread over a cluster
HELD_PAIRS = 1 << 20
SALTS = 16


def quantise(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Int8 codes of unit rows, the scale of each row, and the length of its rounding error."""
    scale = np.abs(unit).max(axis=1) / 127
    codes = np.rint(unit / scale[:, None]).astype(np.int8)
    return codes, scale, np.linalg.norm(unit - codes * scale[:, None], axis=1)


def similar_pairs(left: np.ndarray, right: np.ndarray,
                  threshold: float = THRESHOLD) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions (i, j) of unit rows whose product is at least ``threshold``, tile by tile.

    With x = x' + e and y = y' + f for codes x', y' and errors e, f, the product x.y differs from
    x'.y' by at most |e||y| + |x'||f|, and |y| = 1, |x'| <= 1 + |e|.
    """
    left_codes, left_scale, left_error = quantise(left)
    right_codes, right_scale, right_error = quantise(right)
    # Sums of 8-bit products below 2^24 are exact in single precision, which is fast to multiply.
    exact = np.float32 if left.shape[1] * 127 * 127 < 1 << 24 else np.float64
    for column in range(0, len(right), TILE):
        tile = slice(column, column + TILE)
        codes = right_codes[tile].astype(exact).T
        for row in range(0, len(left), STRIP):
            part = slice(row, row + STRIP)
            product = left_codes[part].astype(exact) @ codes
            # threshold - error bound <= scale * scale * product, divided by both scales
            needed = ((threshold - 1e-6 - left_error[part, None] - (1 + left_error[part, None])
                       * right_error[None, tile]) / left_scale[part, None] / right_scale[None, tile])
            i, j = np.nonzero(product >= needed)
            for at in range(0, len(i), CONFIRMED_AT_ONCE):
                some = slice(at, at + CONFIRMED_AT_ONCE)
                rows, columns = i[some] + row, j[some] + column
                true = np.einsum("ij,ij->i", left[rows], right[columns]) >= threshold
                yield rows[true], columns[true]


def _unit_rows(vectors: pa.ChunkedArray) -> np.ndarray:
    flat = pa.chunked_array([chunk.flatten() for chunk in vectors.chunks]).to_numpy()
    rows = flat.astype(np.float64).reshape(len(vectors), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)  # so that no square over- or underflows
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _link_blocks(threshold: float):
    def link(pair: pa.Table) -> pa.Table:
        sides = pair["side"].to_numpy()
        order = np.lexsort((pair["item"].to_numpy(), sides))
        item, copies = pair["item"].to_numpy()[order], pair["copies"].to_numpy()[order]
        unit = _unit_rows(pair["vector"])[order]
        cut = int((sides == 0).sum())
        alone = cut == len(item)  # a block with itself
        by_item = np.argsort(item, kind="stable")  # so that the smallest position is the smallest id
        place = np.argsort(by_item, kind="stable")
        links, roots = np.zeros(len(item)), np.arange(len(item))
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def joined() -> np.ndarray:
            first, second = zip((np.arange(len(item)), roots), *held)
            held.clear()
            return roots_of(len(item), np.concatenate(first), np.concatenate(second))

        for i, j in similar_pairs(unit[:cut], unit if alone else unit[cut:], threshold):
            if alone:
                i, j = i[i != j], j[i != j]
            else:
                j = j + cut
                links += np.bincount(j, copies[i], len(item))
            links += np.bincount(i, copies[j], len(item))
            held.append((place[i], place[j]))
            if sum(len(some) for some, _ in held) > HELD_PAIRS:
                roots = joined()
        near = item[by_item][joined()[place]]
        linked = links > 0
        return pa.table({"item": item[linked], "links": links[linked].astype(np.int64),
                         "near": near[linked]})

    return link


def near_duplicates(rows: DataFrame, key: str = "vec_id", vector: str = "embedding",
                    threshold: float = THRESHOLD) -> DataFrame:
    """Link count and component of every vector; vectors at ``threshold`` or above are linked.

    Null and zero vectors and those with null or non-finite components link with nothing, and
    vectors of different lengths never link. A component is named by its smallest key. Rows that
    repeat a key are vectors of their own, but share counts if the key is the smallest one of each of
    these vectors. Returns key, n_links and component_id only.
    """
    value = F.col(vector)
    usable = (F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
              & F.exists(value, lambda x: x != 0))
    marks = [F.xxhash64(F.lit(seed), vector).alias(f"mark_{seed}") for seed in (1, 2)]
    distinct = tables.settle(
        rows.where(usable & F.col(key).isNotNull()).groupBy(value.alias("vector"))
        .agg(F.min(key).alias("item"), F.count("*").alias("copies")))
    count, values = distinct.agg(F.count("*"), F.coalesce(F.sum(F.size("vector")), F.lit(0))).first()
    blocks = max(1, -(-values // BLOCK_VALUES), min(LEAST_BLOCKS, -(-count // TILE)))
    block = F.pmod(F.xxhash64("vector"), F.lit(blocks)).cast("int")
    met = distinct.select("*", F.size("vector").alias("length"), block.alias("block"),
                          F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("other"))
    pairs = met.select("item", "copies", "vector", "length", F.least("block", "other").alias("low"),
                       F.greatest("block", "other").alias("high"),
                       (F.col("block") > F.col("other")).cast("int").alias("side"))
    found = tables.settle(pairs.groupBy("length", "low", "high").applyInArrow(
        _link_blocks(threshold), "item long, links long, near long"))
    counts = found.groupBy("item").agg(F.sum("links").alias("links"))
    stars = components(found.select("item", "near"))
    linked = tables.settle(
        distinct.withColumnRenamed("vector", vector).select("item", "copies", *marks)
        .join(counts, "item", "left").join(stars, "item", "left")
        .select("mark_1", "mark_2", F.coalesce("root", "item").alias("root"),
                (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("links"))
        .where("links > 0"))
    # A vector that very many rows share is looked up in several tasks.
    salt = F.pmod(F.xxhash64(key), F.lit(SALTS)).cast("int").alias("salt")
    salted = linked.select("*", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    return (rows.select(key, *marks, salt)
            .join(tables.hint_small(salted), ["mark_1", "mark_2", "salt"], "left")
            .select(key, F.coalesce("links", F.lit(0)).alias("n_links"),
                    F.coalesce("root", key).alias("component_id")))


def embedding_links(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate links and components of all embeddings, keeping one of each component."""
    found = near_duplicates(tables.read(spark, root, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))
