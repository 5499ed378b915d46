"""Connected components of links between numbered items, as distributed joins."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.llm import tables


def roots_of(count: int, first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """For items 0 to count-1 linked in pairs, the smallest item that each is connected to."""
    root = np.arange(count)
    while len(first):
        low = np.minimum(root[first], root[second])
        high = np.maximum(root[first], root[second])
        apart = low != high
        if not apart.any():
            break
        first, second = first[apart], second[apart]
        np.minimum.at(root, high[apart], low[apart])
        while True:
            shorter = root[root]
            if (shorter == root).all():
                break
            root = shorter
    return root


def components(links: DataFrame) -> DataFrame:
    """(item, root) for every linked item but the roots: the smallest item of its component.

    ``links`` has two columns of non-null longs. In turn, each item's larger neighbours and then
    its smaller ones are linked to the smallest item seen there, until every component is a star.
    Smallest neighbours are partly found before each shuffle, and both sides of each join are
    shuffled as they are, so an item with very many links can be split over tasks.
    """
    first, second = links.columns
    pairs = links.where(F.col(first) != F.col(second))
    stars = tables.settle(pairs.select(F.greatest(first, second).alias("item"),
                                       F.least(first, second).alias("root")).distinct())
    state = None
    while True:
        both = stars.unionByName(stars.select(F.col("root").alias("item"),
                                              F.col("item").alias("root")))
        least = tables.settle(both.groupBy("item").agg(F.min("root").alias("least"))
                              .select(F.col("item").alias("centre"),
                                      F.least("item", "least").alias("least")))
        stars = tables.settle(both.join(least, F.col("item") == F.col("centre"))
                              .where(F.col("root") > F.col("item"))
                              .select(F.col("root").alias("item"), F.col("least").alias("root"))
                              .distinct())
        least = tables.settle(stars.groupBy("item").agg(F.min("root").alias("least"))
                              .withColumnRenamed("item", "centre"))
        stars = tables.settle(stars.join(least, F.col("item") == F.col("centre"))
                              .where(F.col("root") != F.col("least"))
                              .select(F.col("root").alias("item"), F.col("least").alias("root"))
                              .unionByName(least.toDF("item", "root")).distinct())
        before, state = state, stars.agg(
            F.count("*"), F.sum(F.xxhash64("item", "root").cast("decimal(38,0)"))).first()
        if state == before:
            return stars
