"""Near-duplicate texts by SimHash fingerprints that differ in a few bits.

Fingerprints within the radius agree on some of the parts their bits are cut into, so only
fingerprints that share such parts are compared. They are compared in tiles stored as bit planes:
one machine word holds the same bit of 64 fingerprints, and counters of one bit each add up 64
distances at once. Blocks of 64 are dropped as soon as all their distances exceed the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType
from xxhash import xxh64_intdigest

from candlewick.llm import tables
from candlewick.llm.components import components, roots_of

BITS = 64
RADIUS = 3
SHINGLE = 3
HASH_SEED = 42
TILE = 4096
QUERIES = 512
CROWDED = 512


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """Fingerprint of a text's word shingles, repeats included; 0 for a text without words.

    Only A to Z are lower-cased and only ASCII white space separates words. A bit is set if more
    than half of the shingle hashes have it. Fewer words than a shingle are one shingle.
    """
    words = text.encode("utf-8").lower().split() if text else []
    if not words:
        return 0
    shingles = zip(*(words[start:] for start in range(shingle))) if len(words) > shingle else [words]
    hashes = np.array([xxh64_intdigest(b" ".join(part), HASH_SEED) for part in shingles], "<u8")
    set_bits = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), 65_536):
        part = hashes[start:start + 65_536]
        set_bits += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1,
                                  bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(set_bits * 2 > len(hashes), bitorder="little").view("<u8")[0])


@F.pandas_udf(LongType())
def fingerprints(blocks: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """Fingerprints of a column of texts, as signed longs with the same bits."""
    for texts in blocks:
        found = np.array([fingerprint(text) for text in texts], np.uint64)
        yield pd.Series(found.view(np.int64))


def close_pairs(left: np.ndarray, right: np.ndarray,
                radius: int = RADIUS) -> tuple[np.ndarray, np.ndarray]:
    """Positions (i, j) where ``left[i]`` and ``right[j]`` differ in at most ``radius`` (3) bits."""
    if radius != 3:
        raise ValueError("the counters saturate above a distance of 3")
    lanes = -(-len(right) // BITS)
    padded = np.zeros(lanes * BITS, np.uint64)
    padded[:len(right)] = right
    planes = np.stack([np.packbits((padded >> np.uint64(bit)) & np.uint64(1) != 0,
                                   bitorder="little").view("<u8") for bit in range(BITS)])
    masks = np.stack([np.uint64(0) - ((left >> np.uint64(bit)) & np.uint64(1))
                      for bit in range(BITS)])
    query, lane = (grid.ravel() for grid in np.indices((len(left), lanes)))
    ones, twos, over = (np.zeros(len(query), np.uint64) for _ in range(3))
    every = ~np.uint64(0)
    for bit in range(BITS):
        if bit < 16:  # nearly all blocks are still open: no need to pick them
            differ = (masks[bit][:, None] ^ planes[bit]).ravel()
        else:
            if bit % 4 == 0:
                kept = np.flatnonzero(over != every)
                query, lane = query[kept], lane[kept]
                ones, twos, over = ones[kept], twos[kept], over[kept]
            differ = masks[bit][query] ^ planes[bit][lane]
        carry = ones & differ
        ones ^= differ
        over |= twos & carry
        twos ^= carry
    found = np.flatnonzero(over != every)
    block, place = np.nonzero(np.unpackbits((~over[found]).view(np.uint8).reshape(-1, 8), axis=1,
                                            bitorder="little"))
    i, j = query[found][block], lane[found][block] * BITS + place
    real = j < len(right)
    return i[real], j[real]


def _link_tile(tile: pa.Table) -> pa.Table:
    """Links that connect the near fingerprints of a tile, each to the smallest it reaches."""
    values = np.unique(tile["fingerprint"].to_numpy())
    found = [close_pairs(values[start:start + QUERIES].view(np.uint64), values.view(np.uint64))
             for start in range(0, len(values), QUERIES)]
    first = np.concatenate([i + start * QUERIES for start, (i, _) in enumerate(found)])
    second = np.concatenate([j for _, j in found])
    roots = roots_of(len(values), first, second)
    linked = np.flatnonzero(roots != np.arange(len(values)))
    return pa.table({"first": values[linked], "second": values[roots[linked]]})


def part_masks(parts: int, radius: int = RADIUS) -> list[int]:
    """Signed masks of all choices of ``parts - radius`` out of ``parts`` runs of bits.

    Two values that differ in at most ``radius`` bits agree under at least one of the masks.
    """
    edges = [BITS * part // parts for part in range(parts + 1)]
    runs = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    masks = [sum(chosen) for chosen in combinations(runs, parts - radius)]
    return [mask - (1 << BITS) if mask >> (BITS - 1) else mask for mask in masks]


def near_links(values: DataFrame, parts: int | None = None) -> DataFrame:
    """Links (first, second) that connect all fingerprints within the radius of each other.

    ``values`` holds distinct fingerprints, settled. More parts give more copies of each row but
    far fewer chance meetings; by default their number follows the number of fingerprints. Rows
    that share a crowded part are spread over tiles, and every two of its tiles are compared.
    """
    count = values.count()
    if parts is None:
        parts = next((n for n in (4, 5, 6) if count >> (BITS * (n - RADIUS) // n) < 1024), 7)
    masks = part_masks(parts)
    keyed = values.select("fingerprint", F.explode(F.array(*[
        F.xxhash64(F.lit(place), F.col("fingerprint").bitwiseAND(F.lit(mask)))
        for place, mask in enumerate(masks)])).alias("part"))
    crowded = tables.settle(keyed.groupBy("part").count().where(F.col("count") > CROWDED)
                            .select(F.col("part").alias("crowded"),
                                    F.ceil(F.col("count") * 2 / TILE).alias("tiles")))
    tiles = max(1, count * len(masks) * 2 // TILE)
    placed = keyed.join(tables.hint_small(crowded), F.col("part") == F.col("crowded"), "left")
    own = F.pmod(F.xxhash64(F.lit("tile"), "fingerprint"), F.col("tiles"))
    pairs = F.transform(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1),
                        lambda other: F.xxhash64("part", F.least(own, other),
                                                 F.greatest(own, other)))
    alone = F.array(F.pmod(F.col("part"), F.lit(tiles)))
    tiled = placed.select("fingerprint",
                          F.explode(F.when(F.col("tiles").isNull(), alone).otherwise(pairs))
                          .alias("tile"))
    return tiled.groupBy("tile").applyInArrow(_link_tile, "first long, second long")


def _placed(marked: DataFrame) -> DataFrame:
    """Settled rows of a key and a fingerprint with their component: root, smallest key and rows."""
    values = tables.settle(marked.groupBy("fingerprint").agg(F.min("key").alias("smallest"),
                                                             F.count("*").alias("held")))
    stars = components(near_links(values.select("fingerprint")))
    named = values.join(stars, F.col("fingerprint") == F.col("item"), "left").select(
        F.col("fingerprint").alias("value"), "smallest", "held",
        F.coalesce("root", "fingerprint").alias("root"))
    whole = named.groupBy("root").agg(F.min("smallest").alias("component_id"),
                                      F.sum("held").alias("rows"))
    named = tables.settle(named.join(whole, "root").select("value", "root", "component_id", "rows"))
    return marked.join(named, F.col("fingerprint") == F.col("value"))


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint and component of every document; linked documents share a component.

    A component is named by its smallest key. Null texts count as empty, and texts without words
    share fingerprint 0 and are linked like any others. Rows that repeat a key each follow their own
    text. Returns key, fingerprint (signed long) and component_id only.
    """
    marked = tables.settle(docs.select(F.col(key).alias("key"),
                                       fingerprints(F.col(text)).alias("fingerprint")))
    return _placed(marked).select(F.col("key").alias(key), "fingerprint", "component_id")


def without_near_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents with the smallest key of each component, all their columns unchanged."""
    marked = tables.settle(docs.select(F.col(key).alias("key"),
                                       tables.text_digest(F.col(text)).alias("digest"),
                                       fingerprints(F.col(text)).alias("fingerprint")))
    rows = tables.settle(_placed(marked).where("rows > 1").select(
        "key", "digest", F.col("root").alias("group"), F.col("component_id").alias("chosen_key")))
    return tables.one_of_each_group(docs, rows, key, text)


def document_components(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    found = near_duplicates(tables.read(spark, root, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                        "component_id")
