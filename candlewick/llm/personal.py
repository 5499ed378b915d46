"""Personal data in texts: fixed formats, and look-alikes judged by boosted trees.

E-mail addresses, IP addresses, card numbers and international phone numbers that meet their format
are always found. Beside them, generators with high recall propose looser candidates, such as phone
numbers without a country code or addresses with "at" and "dot" written out. Boosted trees score
them by their shape and the text around them. Each kind has a threshold calibrated on examples held
out from training, and only candidates above it are added.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.llm import tables
from candlewick.llm.boosting import BoostedTrees

KINDS = ("email", "ip", "card", "phone")
PRECISION = 0.99
SAMPLED_DOCUMENTS = 20_000
SAMPLED_CANDIDATES = 20_000
NEVER = 2.0

Span = tuple[int, int, int]  # start, kind as a place in KINDS, end

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match can only start where a run of digits starts, which keeps long runs linear.
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NUMBER = re.compile(r"[(]?[0-9](?:[ ().-]{0,2}[0-9]){6,18}(?![0-9])")
_SPELLED = re.compile(r"\s?[\[({]?\s?\bat\b\s?[\])}]?\s?[a-z0-9-]{1,63}"
                      r"(?:(?:\.|\s?[\[({]?\s?\bdot\b\s?[\])}]?\s?)[a-z0-9-]{2,24}){1,4}", re.IGNORECASE)
_NAME_BEFORE = re.compile(r"[A-Za-z0-9._%+-]{1,64}$")
_CUES = (r"mail|contact|write to|address|adresse", r"\bip\b|host|server",
         r"card|visa|credit|karte|carte|tarjeta",
         r"phone|\btel|call|fax|mobile|cell|whatsapp|ruf|appel|llam",
         r"order|invoice|\bno\b|number|version|isbn|date|born|id\b|ref|bestell|token|key",
         r"\blot\b|serial|batch|\bsku\b|\bpart\b|model|track|parcel|article|account|konto|charge|serie")
_CUE = [re.compile(cue, re.IGNORECASE) for cue in _CUES]

_DATE = re.compile(r"(?:[0-9]{4}([-./])[0-9]{1,2}\1[0-9]{1,2}|[0-9]{1,2}([-./])[0-9]{1,2}\2[0-9]{4})(?![0-9])")
_LONG_NUMBER = re.compile(r"[0-9]{14,}|[0-9]{4}([ -])[0-9]{4}(?:\1[0-9]{4})+")
_NAMED_NUMBER = re.compile(r"\b(?:order|invoice|isbn|version|token|key|ref|id|bestellung|rechnung)\W{0,3}"
                           r"(?:(?:no|nr|number)\W{0,3})?$", re.IGNORECASE)


def _digits(text: str) -> list[int]:
    return [ord(letter) - 48 for letter in text if "0" <= letter <= "9"]


def passes_luhn(digits: list[int]) -> bool:
    """Whether the last digit is right by the Luhn rule."""
    doubled = sum(digit * 2 - 9 * (digit > 4) for digit in digits[-2::-2])
    return (sum(digits[-1::-2]) + doubled) % 10 == 0


def format_spans(text: str) -> list[Span]:
    """Spans that meet a fixed format, by start and then kind."""
    found = []
    at, end = text.find("@"), 0
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at) if start < at else None
        if domain:
            end = domain.end()
            found.append((start, 0, end))
        at = text.find("@", max(at + 1, end))
    for match in _IP.finditer(text):
        parts = [part.lstrip("0") for part in match[0].split(".")]
        if all(len(part) <= 3 and int(part or 0) <= 255 for part in parts):
            found.append((match.start(), 1, match.end()))
    for match in _CARD.finditer(text):
        if match.end() - match.start() >= 14:
            digits = _digits(match[0])
            if 14 <= len(digits) <= 19 and passes_luhn(digits):
                found.append((match.start(), 2, match.end()))
    for match in _PHONE.finditer(text):
        if 10 <= len(_digits(match[0])) <= 15:
            found.append((match.start(), 3, match.end()))
    return sorted(found)


def candidates(text: str) -> list[Span]:
    """Loose candidates; they may overlap each other and the fixed formats."""
    found = []
    for match in _NUMBER.finditer(text):
        count = len(_digits(match[0]))
        kind = 1 if match[0].count(".") == 3 and count <= 12 else 2 if count > 13 else 3
        found.append((match.start(), kind, match.end()))
    for match in _SPELLED.finditer(text):
        name = _NAME_BEFORE.search(text, max(0, match.start() - 64), match.start())
        if name:
            found.append((name.start(), 0, match.end()))
    return found


def looks_alike(text: str, span: Span) -> bool:
    """Whether a candidate of no fixed format is known to be something else than personal data.

    Known are dates, long numbers without a card's check digit, parts of codes and paths, and numbers
    named as that of an order, a version or the like. Of other candidates nothing is known.
    """
    start, kind, end = span
    if kind == 0:
        return False
    before, after = text[max(0, start - 1):start], text[end:end + 1]
    return bool(before.isalnum() or after.isalnum() or before in tuple("=/#_") or after in tuple("=/#_")
                or _DATE.match(text, start, end) or _LONG_NUMBER.fullmatch(text, start, end)
                or _NAMED_NUMBER.search(text[max(0, start - 24):start]))


def features(text: str, span: Span) -> list[int]:
    """Shape of a candidate and what stands around it, as small whole numbers."""
    start, kind, end = span
    found = text[start:end]
    digits = _digits(found)
    groups = [len(group) for group in re.findall(r"[0-9]+", found)] or [0]
    before, after = text[max(0, start - 1):start], text[end:end + 1]
    around = text[max(0, start - 24):start]
    return [kind, len(digits), len(groups), max(groups), groups[0], groups[-1],
            found.count("."), found.count("-"), found.count(" "), found.count("("),
            found.count("[") + found.count("{"), int(digits[:1] == [0]), int(bool(digits) and passes_luhn(digits)),
            before.isalnum() + 2 * (before in "\"'=/#_:"), after.isalnum() + 2 * (after in "\"'=/#_%"),
            len(set(digits)), *[int(bool(cue.search(around))) for cue in _CUE]]


# Made-up examples of formats: 9 stands for any digit. The first list is personal data.
_PERSONAL = ("call (999) 555-9999", "tel 999-555-9999", "Phone: 999.555.9999", "fax 0999 5559999",
             "mobile 0999 555 99 99", "my number (999) 555-9999", "write to ann at mail dot example",
             "contact joe99 [at] example [dot] com", "mail eva (at) example (dot) org",
             "reach me: 999-555-9999", "max at example dot com", "portable 09 99 99 99 99",
             "ruf 0999 9999999", "09999 999999", "phone 09999 999999", "09 99 99 99 99",
             "ann [at] example.com", "joe.k (at) mail.example.org",
             "contact eva99 [at] example.net")
_OTHER = ("on 2999-09-19", "19.09.2999", "order 9999999999", "invoice no 99999-999", "id 99999999",
          "isbn 978-9-999-99999-9", "version 9.99.999.99", "token=99999999999999", "ref #9999999",
          "a99999999999b", "9999999999999999", "9999 9999 9999 9999", "1999-2999", "1 999 999 999",
          "he looked at the dot there", "from 9999999 to 9999999", "9.999999999", "at 9 dot 99",
          "lot 999-999-9999", "serial 9999-999-999", "batch 999 999 9999", "sku 99999 999999",
          "part 09 99 99 99 99", "tracking 0999 9999999", "account 09999 999999", "meet at example.com",
          "look at mail.example.org", "model (999) 999-9999", "key \"9999999999\"", "2999 2999 2999", "99:99 19-09-2999", "9999999")
_FILLER = "the und de la of is per sur mit una".split()


def _invented(repeats: int = 60) -> tuple[list[list[int]], list[int]]:
    """Features and labels of examples made from the format lists."""
    random = np.random.default_rng(0)
    rows, labels = [], []
    for label, patterns in ((1, _PERSONAL), (0, _OTHER)):
        for pattern in patterns:
            for _ in range(repeats):
                left, right = random.choice(_FILLER, 2)
                filled = re.sub("9", lambda _: str(random.integers(10)), pattern)
                text = f"{left} {filled} {right}."
                for span in candidates(text):
                    rows.append(features(text, span))
                    labels.append(label)
    return rows, labels


class PersonalData:
    """Boosted trees with one calibrated threshold per kind."""

    def __init__(self, rows: np.ndarray, labels: np.ndarray):
        held = np.arange(len(rows)) % 4 == 3
        self.trees = BoostedTrees(rows[~held], labels[~held])
        scores = self.trees.score(rows[held])
        self.thresholds = np.array([
            self._threshold(scores[mine], labels[held][mine])
            for mine in (rows[held][:, 0] == kind for kind in range(len(KINDS)))])

    @staticmethod
    def _threshold(scores: np.ndarray, labels: np.ndarray) -> float:
        """The lowest score from which enough held-out candidates are personal data."""
        order = np.argsort(-scores, kind="stable")
        right = np.cumsum(labels[order]) / np.arange(1, len(order) + 1)
        last = np.append(scores[order][1:] != scores[order][:-1], True)  # equal scores go together
        enough = np.flatnonzero((right >= PRECISION) & last[:len(order)])
        return max(0.5, float(scores[order][enough[-1]])) if len(enough) else NEVER

    def added(self, texts: list[str], fixed: list[list[Span]]) -> list[list[Span]]:
        """Chosen candidates of each text that overlap neither fixed spans nor better candidates."""
        proposed = [(place, span) for place, text in enumerate(texts)
                    for span in _clear_of(fixed[place], candidates(text))]
        chosen: list[list[Span]] = [[] for _ in texts]
        if not proposed:
            return chosen
        rows = np.array([features(texts[place], span) for place, span in proposed])
        scores = self.trees.score(rows)
        for at in np.argsort(-scores, kind="stable"):
            place, span = proposed[at]
            if scores[at] >= self.thresholds[span[1]] and _clear_of(chosen[place], [span]):
                chosen[place] = sorted([*chosen[place], span])
        return chosen


def _clear_of(taken: list[Span], spans: list[Span]) -> list[Span]:
    """The spans that overlap none of ``taken``, which is sorted by start."""
    if not taken or not spans:
        return spans
    starts = np.array([span[0] for span in taken])
    reach = np.maximum.accumulate([span[2] for span in taken])
    before = np.searchsorted(starts, [span[2] for span in spans]) - 1
    return [span for span, last in zip(spans, before) if last < 0 or reach[last] <= span[0]]


def fit(docs: DataFrame, text: str = "text") -> PersonalData:
    """Fit on made-up examples and on candidates from about ``SAMPLED_DOCUMENTS`` documents.

    A corpus candidate counts as personal data if it overlaps a span of fixed format, and as something
    else if it is a known look-alike. Others teach nothing, as they may well be personal data. At most
    ``SAMPLED_CANDIDATES`` distinct feature rows reach the driver. The made-up examples are repeated
    until they are as many, so that they weigh no less in a large corpus.
    """
    share = min(1.0, SAMPLED_DOCUMENTS / max(1, docs.count()))

    @F.pandas_udf("array<array<int>>")
    def examples(texts: pd.Series) -> pd.Series:
        found = []
        for value in texts:
            spans = candidates(value)
            clear = set(_clear_of(format_spans(value), spans)) if spans else set()
            found.append([[*features(value, span), int(span not in clear)] for span in spans
                          if span not in clear or looks_alike(value, span)])
        return pd.Series(found, dtype=object)

    drawn = docs.select(F.col(text).alias("text")).dropna().where(
        F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share * 1_000_000)
    rows = (drawn.select(F.explode(examples("text")).alias("row")).distinct()
            .orderBy(F.xxhash64("row"), "row").limit(SAMPLED_CANDIDATES).collect())
    made, labels = _invented()
    repeats = max(1, -(-len(rows) // len(made)))
    made, labels = made * repeats, labels * repeats
    return PersonalData(np.array(made + [row["row"][:-1] for row in rows]),
                        np.array(labels + [row["row"][-1] for row in rows]))


def find(spark: SparkSession, model: PersonalData, text: Column) -> Column:
    """A struct of ``fixed`` and ``added`` spans (start, kind, end) for each text.

    Offsets count characters, ends are exclusive, and kinds are places in ``KINDS``. A null or
    empty text has none.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("fixed array<struct<start:int,kind:int,end:int>>, "
                  "added array<struct<start:int,kind:int,end:int>>")
    def spans(blocks: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        names = ("start", "kind", "end")
        for block in blocks:
            texts = [value or "" for value in block]
            fixed = [format_spans(value) for value in texts]
            added = shared.value.added(texts, fixed)
            yield pd.DataFrame({name: [[dict(zip(names, span)) for span in row] for row in rows]
                                for name, rows in (("fixed", fixed), ("added", added))})

    return spans(text)


def _listed(spans: Column) -> Column:
    """Spans as ``kind:start:end`` joined by commas."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda span: F.concat_ws(
        ":", F.get(kinds, span["kind"]), span["start"], span["end"])), ",")


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data found in every document: counts by kind and all spans."""
    documents = tables.read(spark, root, "documents")
    found = documents.select("doc_id", find(spark, fit(documents), F.col("text")).alias("found"))
    fixed = F.col("found.fixed")
    counts = [F.size(F.filter(fixed, lambda span: span["kind"] == kind)).cast("long")
              .alias(f"n_{name}") for kind, name in enumerate(KINDS)]
    return found.select(
        "doc_id", *counts, F.sha2(_listed(fixed), 256).alias("base_sha256"),
        _listed(F.array_sort(F.concat(fixed, F.col("found.added")))).alias("spans"))
