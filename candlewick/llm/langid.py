"""Language identification in two steps: the language family, then the language within it.

A text becomes hashed counts of its letter pairs and triples. One linear support vector machine
per family chooses the family. Within the family, one machine per pair of languages votes, so each
decision only has to separate two close relatives.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.llm import tables

UNDETERMINED = "und"
FEATURES = 4096
SAMPLE_PER_LANGUAGE = 400
SAMPLE_ROWS = 20_000  # of all languages together
ROWS_AT_ONCE = 512
CHARACTERS_AT_ONCE = 1 << 20

# Languages of the larger families, by ISO 639-1 code; any other language is a family of its own.
FAMILIES = {
    "germanic": "af da de en fy is lb nl no nb nn sv",
    "romance": "ca es fr gl it la oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "indo-aryan": "bn gu hi mr ne pa si ur",
    "turkic": "az kk ky tr tt ug uz",
    "uralic": "et fi hu",
}
FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes.split()}

_NOT_LETTERS = re.compile(r"[\W\d_]+")


def letter_counts(text: str | None) -> np.ndarray | None:
    """Unit vector of hashed letter pairs and triples of the whole text; None without a letter."""
    words = _NOT_LETTERS.sub(" ", text.lower()) if text else ""
    if not any(map(str.isalpha, words)):
        return None
    words = f" {words} "
    counts = np.zeros(FEATURES, np.int64)
    for start in range(0, len(words), CHARACTERS_AT_ONCE):  # each with the two characters behind it
        piece = words[start:start + CHARACTERS_AT_ONCE + 2]
        codes = np.frombuffer(piece.encode("utf-32-le"), dtype=np.uint32)
        pairs = codes[:-1] * np.uint32(2654435761) + codes[1:] * np.uint32(40503)
        triples = pairs[:-1] * np.uint32(31) + codes[2:] * np.uint32(2246822519)
        for hashes in (pairs[:CHARACTERS_AT_ONCE], triples[:CHARACTERS_AT_ONCE]):
            counts += np.bincount((hashes ^ (hashes >> 15)) % FEATURES, minlength=FEATURES)
    roots = np.sqrt(counts)
    return (roots / np.linalg.norm(roots)).astype(np.float32)


def fit_machine(rows: np.ndarray, positive: np.ndarray, cost: float = 10.0,
                steps: int = 200) -> np.ndarray:
    """Weights and bias of a linear machine with squared hinge loss, by accelerated descent.

    Both classes weigh the same, however many rows each has.
    """
    rows = np.hstack([rows, np.ones((len(rows), 1), np.float32)])
    sign = np.where(positive, 1.0, -1.0).astype(np.float32)
    share = np.where(positive, 0.5 / positive.sum(), 0.5 / (~positive).sum()).astype(np.float32)
    rate = 1 / (1 / cost + 4.0)
    weights = ahead = np.zeros(rows.shape[1], np.float32)
    for step in range(steps):
        short = np.maximum(0, 1 - sign * (rows @ ahead))
        slope = ahead / cost - 2 * rows.T @ (share * sign * short)
        moved = ahead - rate * slope
        ahead = moved + step / (step + 3) * (moved - weights)
        weights = moved
    return weights


class LanguageModel:
    """Machines for each family and for each pair of languages inside a family."""

    def __init__(self, rows: np.ndarray, languages: np.ndarray):
        family = np.array([FAMILY_OF.get(language, language) for language in languages])
        self.families = sorted(set(family))
        self.members = [sorted(set(languages[family == name])) for name in self.families]
        self.duels = [(f, a, b) for f, names in enumerate(self.members)
                      for a, b in combinations(range(len(names)), 2)]
        fitted = []
        if len(self.families) > 1:
            fitted += [fit_machine(rows, family == name) for name in self.families]
        for f, a, b in self.duels:
            first, second = self.members[f][a], self.members[f][b]
            chosen = (languages == first) | (languages == second)
            fitted.append(fit_machine(rows[chosen], languages[chosen] == first))
        self.weights = np.array(fitted, np.float32).reshape(-1, FEATURES + 1)

    def predict(self, texts: pd.Series) -> pd.DataFrame:
        """Language and score of each text; ``und`` and 0 where it has no letter."""
        found = [letter_counts(text) for text in texts]
        known = np.array([row is not None for row in found], dtype=bool)
        languages = np.full(len(found), UNDETERMINED, dtype=object)
        scores = np.zeros(len(found))
        if known.any() and self.families:
            rows = np.stack([row for row in found if row is not None])
            margins = rows @ self.weights[:, :-1].T + self.weights[:, -1]
            languages[known], scores[known] = self._decide(margins)
        return pd.DataFrame({"language": languages, "score": scores})

    def _decide(self, margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        split = len(self.families) if len(self.families) > 1 else 0
        count = np.arange(len(margins))
        if split:
            family = margins[:, :split].argmax(axis=1)
            sure = margins[count, family]
        else:
            family, sure = np.zeros(len(margins), int), np.full(len(margins), np.inf)
        names = np.empty(len(margins), dtype=object)
        for f, members in enumerate(self.members):
            mine = np.flatnonzero(family == f)
            votes = np.zeros((len(mine), len(members)))
            least = np.full((len(mine), len(members)), np.inf)
            for column, (owner, a, b) in enumerate(self.duels, start=split):
                if owner == f:
                    margin = margins[mine, column]
                    votes[:, a] += margin > 0
                    votes[:, b] += margin <= 0
                    least[:, a] = np.minimum(least[:, a], margin)
                    least[:, b] = np.minimum(least[:, b], -margin)
            best = (votes + np.tanh(np.clip(least, -5, 5)) / 4).argmax(axis=1)  # margins break ties
            names[mine] = np.array(members, dtype=object)[best]
            sure[mine] = np.minimum(sure[mine], least[np.arange(len(mine)), best])
        return names, 1 / (1 + np.exp(-4 * np.clip(sure, -10, 10)))


def fit(labelled: DataFrame, text: str = "text", language: str = "lang",
        per_language: int = SAMPLE_PER_LANGUAGE, most_rows: int = SAMPLE_ROWS) -> LanguageModel:
    """Fit on about ``per_language`` distinct texts of each language, drawn by a hash of the text.

    With so many languages that these would be more than ``most_rows``, each gives fewer. Rows with a
    null text or language are left out, as are texts without letters and further copies of a text; none
    of them counts towards a language's size. Rarer languages are taken whole. Only the hashed counts of
    the drawn texts that aren't zero reach the driver.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(language).alias("language")).dropna()
    rows = rows.where(F.col("text").rlike(r"\p{L}"))
    sizes = {row["language"]: row["texts"] for row in rows.groupBy("language").agg(
        F.count_distinct(F.xxhash64("text")).alias("texts")).collect()}
    if not sizes:
        return LanguageModel(np.zeros((0, FEATURES), np.float32), np.array([], dtype=object))
    per_language = min(per_language, max(1, most_rows // len(sizes)))
    share = F.create_map(*[F.lit(part) for name, size in sizes.items()
                           for part in (name, min(1.0, per_language / size))])
    drawn = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) / 1_000_000
                       < share[F.col("language")]).distinct()

    @F.pandas_udf("binary")
    def counts(texts: pd.Series) -> pd.Series:
        found = (letter_counts(value) for value in texts)
        return pd.Series([None if row is None else np.append(
            np.flatnonzero(row).astype(np.float32), row[row > 0]).tobytes() for row in found], dtype=object)

    # Spark runs a function that it takes for repeatable once for the filter and again for the result.
    counts = counts.asNondeterministic()
    sample = (drawn.select("language", counts("text").alias("counts")).dropna()
              .orderBy("language", "counts").collect())
    rows = np.zeros((len(sample), FEATURES), np.float32)
    for row, found in zip(rows, sample):
        places, values = np.frombuffer(found["counts"], np.float32).reshape(2, -1)
        row[places.astype(int)] = values
    return LanguageModel(rows, np.array([row["language"] for row in sample], dtype=object))


def detect(spark: SparkSession, model: LanguageModel, text: Column) -> Column:
    """A struct of ``language`` and ``score`` (0 to 1) for each text, found once per text."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("language string, score double")
    def predict(blocks: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in blocks:
            for start in range(0, len(texts), ROWS_AT_ONCE):
                yield shared.value.predict(texts[start:start + ROWS_AT_ONCE])

    return predict.asNondeterministic()(text)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from the labelled documents that are not held out.

    A quarter of the documents, chosen by a checksum of the id, is held out from learning.
    """
    documents = tables.read(spark, root, "documents").withColumn(
        "held_out", F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False)))
    model = fit(documents.where(~F.col("held_out")))
    found = documents.select("doc_id", "held_out",
                             detect(spark, model, F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.language").alias("lang_pred"),
                        F.col("found.score").alias("score"))
