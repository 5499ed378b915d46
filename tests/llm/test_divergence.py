"""Source audit against a plain recount with whole numbers."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from candlewick.llm import divergence
from candlewick.llm.transducer import Transducer

TERMS = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def recount(docs, least, most=50):
    """All rows of the audit, each term's share worked out for every group."""
    seen, used = defaultdict(Counter), defaultdict(Counter)
    for text, language, source in docs:
        terms = [re.sub("[A-Z]", lambda letter: letter[0].lower(), term) for term in TERMS.findall(text or "")]
        seen[language or ""].update(set(terms))
        used[language or "", source or ""].update(terms)
    rows = set()
    for language, documents in seen.items():
        kept = sorted((term for term, n in documents.items() if n >= least), key=str.encode)

        def shares(counts):
            total = sum(counts[term] for term in kept)
            return [1 + 10**9 * (counts[term] + 5) // (total + 5 * len(kept)) for term in kept]

        counts = {source: n for (spoken, source), n in used.items() if spoken == language}
        every = shares(sum(counts.values(), Counter()))
        for source, own in counts.items():
            mine = shares(own)
            pairs = sorted((-sum(abs(p - q) for p, q in zip(mine, shares(other))), name.encode())
                           for name, other in counts.items() if name != source)
            rows |= {(language, source, "pair", name.decode(), -value, rank)
                     for rank, (value, name) in enumerate(pairs, 1)}
            above = sorted((q - p, place) for place, (p, q) in enumerate(zip(mine, every))
                           if p > q and own[kept[place]])
            rows |= {(language, source, "term", kept[place], -value, rank)
                     for rank, (value, place) in enumerate(above[:most], 1)}
    return rows


# Made up for this test: ties, nulls, a language without kept terms, letters beyond ASCII.
DOCS = [("Red red BLUE éÉ", "en", "a"), ("red blue stone", "en", "b"), ("blue Stone stone", "en", None),
        ("", "en", "quiet"), (None, None, None), ("red", None, "a"), ("漢字 red-blue", "en", "b"),
        ("漢字 漢", "en", "a"), ("alone", "xx", "a"), ("other", "xx", "b"), ("Ünique é", "en", "ä")] + [
    (" ".join(f"w{chr(97 + i % 7)}{chr(97 + i % 5)}" for i in range(n)), "en", f"s{n % 4}") for n in range(40)]


@pytest.mark.parametrize("limits", [{}, {"PART_TERMS": 5, "PASS_BYTES": 300, "TEXT_BYTES": 50, "CELLS": 8,
                                         "COUNTED_TERMS": 3}])
def test_audit_matches_a_recount(spark, monkeypatch, limits):
    for name, value in limits.items():  # small limits: many transducers, passes and stretches
        monkeypatch.setattr(divergence, name, value)
    docs = spark.createDataFrame([(*row, 1) for row in DOCS],
                                 "text string, lang string, source string, place int").repartition(3)
    found = [tuple(row) for row in divergence.audit_sources(docs, least_documents=2).collect()]
    assert len(found) == len(set(found)) and set(found) == recount(DOCS, 2)
    assert divergence.audit_sources(docs.limit(0), 2).count() == 0


def test_whole_table_matches_a_recount(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/documents.parquet").select("text", "lang", "source").collect()
    assert {tuple(row) for row in divergence.document_sources(spark, data_root).collect()} == recount(docs, 30)


def test_transducer_gives_places_in_the_list():
    terms = sorted({f"{a}{b}{c}".encode() for a in ("", "x", "é") for b in "abc" for c in ("", "s", "ing")})
    asked = [*terms, b"x", b"as_", b"zz", b"\xc3"]
    text = np.frombuffer(b"".join(asked), np.uint8)
    ends = np.cumsum(list(map(len, asked)))
    for listed in (terms, terms[:1], []):
        built = Transducer.load(Transducer.build(listed).dump())
        places = built.places(text, ends - list(map(len, asked)), ends).tolist()
        assert places == [listed.index(term) if term in listed else -1 for term in asked]
    assert len(Transducer.build(terms).final) < 12
