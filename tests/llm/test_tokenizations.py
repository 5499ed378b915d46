"""Aligned tokenizers and token files against the tokenizer libraries on whole texts."""

import hashlib
import os
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from candlewick.llm import alignment, packing, parts, tokenfiles

FOLDER = os.environ["TOKENIZER_DIR"]
BYTE_LEVEL = os.path.join(FOLDER, "byte_bpe_50k.json")
PIECES = os.path.join(FOLDER, "piece_bpe_32k.model")

# Made up for these tests: white space of all kinds, special tokens as text, copies and long texts.
ODD_TEXTS = [None, "", " ", "   ", "word", " word", "word ", "two  spaces", "a\n b\t c \n\n d", "end \x1c x",
             "it's 'll 12 345", "é漢字 🙂 ñ", "a ▁ b", "<|endoftext|> and <s> </s> <0x41>", "    x ",
             "x" * 5000, "the cat sat on the mat. " * 3000, "the cat", "the cat", "tab\t\t  two", "\r\n \r\n"]


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(i * 7 % 19, text, "clash") for i, text in enumerate(ODD_TEXTS)] + [(None, "no key", "")]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(3)


def ends(tokens, ids):
    return np.cumsum([len(tokens[i]) for i in ids]).tolist()


def test_alignment_matches_whole_texts(spark, odd):
    a, b = Tokenizer.from_file(BYTE_LEVEL), SentencePieceProcessor(model_file=PIECES)
    a.encode_special_tokens = True
    with open(BYTE_LEVEL, "rb") as file:
        tokens_a = parts.ByteLevelTokenizer(file.read(), plain=True).tokens()
    tokens_b = alignment.piece_tokens(b)
    wanted, counts = {}, Counter()
    for text in {text for text in ODD_TEXTS if text} | {"no key"}:
        ids_a, ids_b = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
        spelled = [b"".join(tokens[i] for i in ids)
                   for tokens, ids in ((tokens_a, ids_a), (tokens_b, ids_b))]
        if spelled != [(" " + text).encode()] * 2:
            continue
        ends_a, ends_b = ends(tokens_a, ids_a), ends(tokens_b, ids_b)
        groups, links, start = [], [], 0
        for end in sorted(set(ends_a) & set(ends_b)):
            sides = [[i for i, at in zip(ids, stops) if start < at <= end]
                     for ids, stops in ((ids_a, ends_a), (ids_b, ends_b))]
            groups.append("|".join(",".join(map(str, side)) for side in sides))
            links.append((sides[0][-1], sides[1][-1]))
            start = end
        wanted[text] = len(ids_a), len(ids_b), ";".join(groups), links
    assert "a ▁ b" not in wanted and len(wanted) > 12
    aligner = alignment.Aligner(spark, BYTE_LEVEL, PIECES)
    found = odd.select("text", aligner.align(F.col("text")).alias("found")).select("text", "found.*")
    rows = alignment.scored_links(found, aligner).collect()
    assert len(rows) == len(ODD_TEXTS) + 1
    for row in rows:
        counts.update(wanted.get(row["text"], (0, 0, "", []))[3])
    most = Counter()
    for (_, other), n in counts.items():
        most[other] = max(most[other], n)
    for row in rows:
        n_a, n_b, groups, links = wanted.get(row["text"], (0, 0, "", []))
        assert (row["n_a"], row["n_b"], row["n_groups"], row["groups"]) == (
            n_a, n_b, len(links), groups), row["text"]
        assert row["count_sum"] == sum(counts[link] for link in links)
        assert row["n_best"] == sum(counts[link] == most[link[1]] for link in links)
    assert alignment.scored_links(found.limit(0), aligner).count() == 0


def test_documents_give_the_digest_of_their_groups(spark, data_root):
    rows = alignment.document_alignment(spark, data_root).collect()
    assert len(rows) == spark.read.parquet(f"{data_root}/documents.parquet").count()
    assert all((row["n_a"] > 0) == (row["groups_sha256"] != "") for row in rows)
    assert hashlib.sha256(b"").hexdigest() not in {row["groups_sha256"] for row in rows}


def test_intervals_fall_into_groups():
    starts, stops = np.array([0, 3, 9, 0, 5, 9]), np.array([3, 9, 12, 5, 9, 12])
    assert alignment.coalesce(starts, stops).tolist() == [0, 0, 1, 0, 0, 1]
    i, j = alignment.overlaps(starts[:3], stops[:3], starts[3:], stops[3:])
    assert list(zip(i.tolist(), j.tolist())) == [(0, 0), (1, 0), (1, 1), (2, 2)]


@pytest.mark.parametrize("size", [0, 1, 119, 120, 121, 5000])
def test_packed_numbers_come_back(size):
    random = np.random.default_rng(size)
    whole = random.integers(0, 1 << 64, size, dtype=np.uint64)
    for values in (whole, whole >> random.integers(0, 64, size, dtype=np.uint64), whole % 50_000,
                   whole % 2, whole * 0):
        words, escaped = packing.pack(values)
        assert (packing.unpack(words, escaped, size) == values).all()
        assert len(words) <= max(size, 1)


def test_new_words_of_many_texts_are_merged_in_one_call(monkeypatch):
    tokenizer = Tokenizer.from_file(BYTE_LEVEL)
    random = np.random.default_rng(7)
    # Made up for the test: new words, and white space, marks and null characters in any order.
    words = ["".join(random.choice(list("aeiounrstlé"), 9)) for _ in range(3000)]
    pieces = [" ", "  ", "\n", "\t", "\r", "\x1c", "\x85", "\xa0", "a", "b1", "'s", "é漢", ",", ".", " the"]
    mixed = ["".join(random.choice(pieces, 9)) for _ in range(3000)]
    texts = [" ".join(words), *mixed, "a\0b \0 c", "\0", "x \n <|endoftext|> \n <|endoftext|>", " ".join(words)]
    with open(BYTE_LEVEL, "rb") as file:
        encoder = parts.TextEncoder(file.read())
    merge, calls = encoder._merge, []

    class Counted:
        def encode_batch_fast(self, lines, **options):
            calls.append(len(lines))
            return merge.encode_batch_fast(lines, **options)

    monkeypatch.setattr(encoder, "_merge", Counted())
    found = list(encoder.of_texts(texts))
    assert found == [np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
                     for text in texts]
    assert len(calls) == 1


def test_token_files_hold_every_document_in_order(spark, odd, tmp_path):
    tokenizer = Tokenizer.from_file(BYTE_LEVEL)
    for name, docs in (("odd", odd), ("nothing", odd.limit(0))):
        tokenfiles.write_tokens(docs, f"{tmp_path}/{name}", BYTE_LEVEL, end_id=2)
        rows = sorted(tokenfiles.read_tokens(spark, f"{tmp_path}/{name}").collect(), key=lambda r: r["start"])
        keys = [-1 if row["key"] is None else row["key"] for row in rows]
        assert keys == sorted(keys) and len(rows) == docs.count()
        place = 0
        found = Counter()
        for row in rows:
            assert row["start"] == place
            place += len(row["ids"]) // 4
            found[row["key"], bytes(row["ids"])] += 1
        assert found == Counter(
            (row["doc_id"], np.array([*tokenizer.encode(row["text"] or "", add_special_tokens=False).ids, 2],
                                     "<u4").tobytes()) for row in docs.collect())


def test_a_token_file_is_read_at_any_place(tmp_path):
    ids = np.random.default_rng(5).integers(0, 50_000, 3 * tokenfiles.BLOCK + 77).astype("<u4")
    writer = tokenfiles.TokenWriter(str(tmp_path))
    for part in (ids[:10], ids[10:10], ids[10:]):
        writer.add(4, part)
    assert writer.close() == (3, len(ids))
    file = tokenfiles.TokenFile(writer.path)
    for start, stop in ((0, 1), (65_530, 65_540), (65_536, 131_072), (0, len(ids)), (9, 9)):
        assert (file.ids(start, stop) == ids[start:stop]).all()
    assert b"".join(row for _, _, rows in file.rows() for row in rows) == ids.tobytes()


def test_document_tokens_checksum(spark, data_root):
    tokenizer = Tokenizer.from_file(BYTE_LEVEL)
    texts = dict(spark.read.parquet(f"{data_root}/documents.parquet").select("doc_id", "text").collect())
    place = 0
    for row in sorted(tokenfiles.document_tokens(spark, data_root).collect()):
        ids = [*tokenizer.encode(texts[row["doc_id"]] or "", add_special_tokens=False).ids, 2]
        assert tuple(row)[1:] == (place, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        place += len(ids)
