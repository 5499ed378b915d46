"""Corpus operators against brute force on small rows, odd ones included."""

import re
import zlib
from collections import Counter

import duckdb
import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from candlewick.llm import (bpe, exact, langid, lines, mixture, personal, sharding, simhash, vectors,
                            webpage)
from candlewick.llm.components import components, roots_of

DOC_SCHEMA = "doc_id long, text string, lang string, source string, size long, shard string"

# Made up for these tests: copies, near copies, nulls, empty, blank and long texts, clashing columns.
WORDS = "red green blue stone river cloud paper glass metal light sound water earth".split()
LONG = " ".join(WORDS[i * i % 13] + str(i % 97) for i in range(6000))
TEXTS = [LONG, LONG, LONG + " end", None, "", "   ", "one", "ONE", "two words", "a b c", "a b c",
         "é漢🙂 'll x", "12 34", "x" * 70_000, "same line\nown text of this page", "shared\n\nother"]
DOCS = [(i, text, "en" if i % 3 else None, None if i % 5 == 0 else f"s{i % 3}", 7, "clash")
        for i, text in enumerate(TEXTS)] + [(1, LONG, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(DOCS, DOC_SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOC_SCHEMA)


def test_encoding_matches_the_known_encoder_and_decodes_to_the_text(spark, docs):
    vocabulary = bpe.Vocabulary.load(bpe.vocabulary_path())
    ranks = {token: rank for rank, token in enumerate(vocabulary.tokens)}
    known = tiktoken.Encoding("known", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks,
                              special_tokens={})
    codec = bpe.Codec(spark, bpe.vocabulary_path())
    rows = docs.select("text", codec.encode(F.col("text")).alias("ids"),
                       codec.round_trip(F.col("text")).alias("both")).collect()
    assert len(rows) == len(DOCS)
    for row in rows:
        text = row["text"] or ""
        assert np.frombuffer(row["ids"], "<u4").tolist() == known.encode_ordinary(text)
        assert row["both"]["ids"] == row["ids"] and bytes(row["both"]["bytes"]) == text.encode()


def test_one_copy_of_each_text_stays(docs, nothing):
    want = Counter(row[1] or "" for row in DOCS)
    keep = {text: max(row[0] for row in DOCS if (row[1] or "") == text) for text in want}
    for row in docs.join(exact.mark_duplicates(docs), "doc_id").collect():
        text = row["text"] or ""
        assert (row["keep_id"], row["group_size"]) == (keep[text], want[text])
        assert row["kept"] == (row["doc_id"] == keep[text])
    kept = exact.without_copies(docs)
    assert kept.columns == docs.columns
    assert {row["text"] or "" for row in kept.collect()} == set(want)
    assert exact.mark_duplicates(nothing).count() == 0


def test_documents_that_share_a_key_are_told_apart(spark):
    other = " ".join(reversed(WORDS))
    rows = [(5, "copied text", 1), (5, other, 2), (9, "copied text", 3), (7, "again", 4),
            (7, "again", 5), (None, "copied text", 6), (None, "without a key", 7), (4, None, 8),
            (4, "", 9)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, digest int")
    kept = exact.without_copies(frame)
    assert kept.columns == frame.columns
    assert Counter((row[0], row[1] or "") for row in kept.collect()) == Counter(
        [(5, other), (9, "copied text"), (7, "again"), (None, "without a key"), (4, "")])
    near = simhash.without_near_copies(frame)
    assert Counter((row[0], row[1] or "") for row in near.collect()) == Counter(
        [(5, "copied text"), (5, other), (7, "again"), (None, "without a key"), (4, "")])


def test_copies_match_the_statement(spark, data_root):
    connection = duckdb.connect()
    connection.sql(f"CREATE VIEW documents AS FROM read_parquet('{data_root}/documents.parquet')")
    want = connection.sql(exact.DOCUMENT_COPIES_SQL).fetchall()
    found = [tuple(row) for row in exact.document_copies(spark, data_root).collect()]
    assert sorted(found) == sorted(want)


def test_shards_have_equal_counts_and_the_same_mixture(spark, docs, nothing):
    rows = spark.range(1000).select(
        F.col("id").alias("doc_id"), F.lit("t").alias("text"),
        F.when(F.col("id") % 3 > 0, "hot").when(F.col("id") % 2 > 0, "cold").alias("source"))
    placed = sharding.assign_shards(rows, 7).join(rows, "doc_id").toPandas()
    counts = placed.groupby("shard").size()
    assert counts.sum() == 1000 and counts.max() - counts.min() <= 1
    for _, slots in placed.groupby("shard")["slot"]:
        assert sorted(slots) == list(range(len(slots)))
    each = placed.fillna("none").groupby(["source", "shard"]).size().unstack()
    assert (each.max(axis=1) - each.min(axis=1)).max() <= 2
    lone = spark.range(800).select(
        F.col("id").alias("doc_id"), F.lit("t").alias("text"),
        F.when(F.col("id") < 100, F.col("id").cast("string")).alias("source"))
    spread = sharding.assign_shards(lone, 8).where("doc_id < 100").groupBy("shard").count()
    assert spread.where("count BETWEEN 3 AND 30").count() == 8
    odd = sharding.assign_shards(docs, 8).collect()
    assert len(odd) == len(DOCS)
    assert Counter(row["text_crc32"] for row in odd) == Counter(
        zlib.crc32((row[1] or "").encode()) for row in DOCS)
    assert sharding.assign_shards(nothing, 8).count() == 0


def targets_by_resharing(sizes, weights, share, most):
    """Hand out the budget by weight again and again until no source is above its limit."""
    names = sorted(sizes, key=lambda name: (name is None, name or ""))
    weight = {name: weights[place % len(weights)] for place, name in enumerate(names)}
    fixed = {}
    while True:
        left = share * sum(sizes.values()) - sum(fixed.values())
        free = [name for name in names if name not in fixed]
        given = {name: left * weight[name] / sum(weight[n] for n in free) for name in free}
        above = {name: most * sizes[name] for name in free if given[name] > most * sizes[name]}
        if not above:
            return fixed | given
        fixed |= above


def test_sources_are_mixed_to_their_targets(spark, docs, nothing):
    rows = spark.range(3000).select(
        F.col("id").alias("doc_id"), F.repeat(F.lit("w "), (F.col("id") % 40).cast("int")).alias("text"),
        F.when(F.col("id") % 3 > 0, "a").when(F.col("id") % 5 > 0, "b")
        .when(F.col("id") % 7 > 0, "c").alias("source"))
    measured = mixture.measured(rows).cache()
    sizes = {row["source"]: row["n"] for row in
             measured.groupBy("source").agg(F.sum("size").alias("n")).collect()}
    plan = {row["source"]: row for row in mixture.mixture(measured, (5, 2, 1), 1.5).collect()}
    want = targets_by_resharing(sizes, (5, 2, 1), 1.5, 2.0)
    taken = {row["source"]: row["n"] for row in mixture.mix(rows, (5, 2, 1), 1.5).groupBy("source")
             .agg(F.sum(F.coalesce(F.regexp_count("text", F.lit("w")), F.lit(0))).alias("n")).collect()}
    for name, target in want.items():
        assert plan[name]["target"] == pytest.approx(target)
        assert abs(taken[name] - target) <= 40
    assert mixture.mix(docs, (1,), share=2.0).count() == 2 * len(DOCS)
    assert mixture.mix(docs, (1,)).columns == docs.columns
    assert mixture.mix(nothing, (5, 2, 1)).count() == 0


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i + 1, i) for i in range(100, 160)] + [(7, i) for i in range(200, 260)] + [(5, 5)]
    found = {row["item"]: row["root"] for row in
             components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 100 for i in range(101, 161)} | {i: 7 for i in range(200, 260)}


def test_close_fingerprints_share_a_component(spark, docs, nothing):
    random = np.random.default_rng(5)
    values = random.integers(0, 2**63, 700, dtype=np.uint64)
    flips = [np.bitwise_or.reduce(np.uint64(1) << random.choice(64, n % 6, False).astype(np.uint64))
             if n % 6 else np.uint64(0) for n in range(700)]
    values = np.unique(np.concatenate([values, values ^ np.array(flips, np.uint64)]).view(np.int64))
    apart = np.bitwise_count((values[:, None] ^ values[None, :]).view(np.uint64))
    i, j = np.nonzero(apart <= simhash.RADIUS)
    want = values[roots_of(len(values), i, j)]
    frame = spark.createDataFrame([(int(v),) for v in values], "fingerprint long")
    for parts in (4, 5):
        stars = {row["item"]: row["root"] for row in
                 components(simhash.near_links(frame, parts)).collect()}
        assert [stars.get(int(v), int(v)) for v in values] == want.tolist()
    assert simhash.fingerprint("A  b\tC d") == simhash.fingerprint("a b c D")
    assert simhash.fingerprint(" \n") == simhash.fingerprint(None) == 0
    found = {row["doc_id"]: row["component_id"] for row in simhash.near_duplicates(docs).collect()}
    assert found[0] == found[1] == found[2] == 0 and found[3] == found[4] == found[5] == 3
    assert found[6] == found[7] == 6 and found[9] == found[10] == 9
    assert simhash.near_duplicates(nothing).count() == 0


def test_similar_vectors_link_as_by_brute_force(spark, monkeypatch):
    random = np.random.default_rng(2)
    base = random.normal(size=(60, 16))
    many = np.concatenate([base, base * 3, base + random.normal(size=base.shape) * 0.25])
    unit = many / np.linalg.norm(many, axis=1, keepdims=True)
    i, j = np.nonzero(unit @ unit.T >= vectors.THRESHOLD)
    i, j = i[i != j], j[i != j]
    rows = [(n, v.tolist()) for n, v in enumerate(many)]
    odd = [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] * 16), (904, []),
           (905, [1.0, 0.0]), (906, [2.0, 0.0])]
    monkeypatch.setattr(vectors, "TILE", 50)
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = {row[0]: (row[1], row[2]) for row in vectors.near_duplicates(frame).collect()}
    links, roots = np.bincount(i, minlength=len(many)), roots_of(len(many), i, j)
    assert [found[n] for n in range(len(many))] == list(zip(links.tolist(), roots.tolist()))
    assert all(found[n] == (0, n) for n in range(900, 905))
    assert found[905] == found[906] == (1, 905)
    assert vectors.near_duplicates(frame.limit(0)).count() == 0


def test_lines_on_many_sites_are_removed(spark, docs, nothing):
    rows = [(i, f"notice {i % 2}\nown text {i}\n", f"site{i % 12}") for i in range(48)]
    rows += [(90, "notice 0", "site0"), (91, None, None)]
    rows += [(92 + i, "notice 0\n\nnotice 0", f"site{2 * i}") for i in range(2)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = {row["doc_id"]: (row["text"], row["n_removed"])
             for row in lines.without_shared_lines(frame, min_sites=6).collect()}
    assert all(found[i] == (f"own text {i}\n", 1) for i in range(48))
    assert found[90] == ("", 1) and found[91] == (None, 0)
    assert found[92] == found[93] == ("notice 0\n\nnotice 0", 0)
    assert lines.without_shared_lines(frame, min_sites=7).where("n_removed > 0").count() == 0
    assert lines.without_shared_lines(docs).count() == len(DOCS)
    assert lines.without_shared_lines(nothing).count() == 0


def test_shared_lines_match_the_statement(spark, data_root):
    documents = spark.read.parquet(f"{data_root}/documents.parquet")
    connection = duckdb.connect()
    connection.sql(f"CREATE VIEW documents AS FROM read_parquet('{data_root}/documents.parquet')")
    want = {bytes(row[0]) for row in connection.sql(lines.SHARED_LINES_SQL).fetchall()}
    assert want == {bytes(row[0]) for row in lines.shared_lines(documents).collect()}


# Made-up page with everything that is not the article around and inside it.
PAGE = """<html><head><title>T</title><script>x="</p>"</script></head><body><header>Site</header>
<nav><a href=/>Home</a></nav><div class="cookie-notice">We use cookies</div><article><h1>Head&amp;line</h1>
<p>First  <b>bold</b> text<br>goes on<p>Short.<div class="ad">Buy</div><form>Sign up</form>
<section id="comments"><p>Nice!</p></section><p>Last caf&eacute; paragraph.</article>
<aside>More</aside><footer>&copy; us</footer>"""


def test_main_text_of_pages(spark):
    want = "Head&line\nFirst bold text goes on\nShort.\nLast café paragraph."
    plain = ("<div id=a><a href=/>x</a> <a href=/>y</a></div><div id=b><p>" + "long text " * 30
             + "</p><p>short</p></div>")
    rows = spark.createDataFrame([(PAGE,), (None,), ("",), ("<![if x]><!bad",), (plain,)], "html string")
    found = [row[0] for row in rows.select(webpage.extract("html")).collect()]
    assert found[:3] == [want, "", ""]
    assert found[4] == ("long text " * 30).strip() + "\nshort"


def test_marks_never_drop_the_article():
    long, end = "long text " * 30 + "end", "A closing paragraph of some length."
    body = f"<p>{long}</p><p>{end}</p>"
    menu = "<nav>Home</nav><div class=menu><a href=/>News</a></div>"
    for start, stop in (("<article class='post-12 category-social tag-search'>", "</article>"),
                        ("<article class=social>", "</article>"), ("<div class='content has-sidebar'>", "</div>"),
                        ("<div class=search>", "</div>"), ("<form><div>", "</div><input></form>"),
                        ("<form class=search><main>", "</main><label>Name</label></form>")):
        assert webpage.main_text(menu + start + body + stop) == f"{long}\n{end}", start
    thread = f"<div id=comments><article class=comment><p>{long * 3}</p></article></div>"
    assert webpage.main_text(f"<main><article>{body}</article>{thread}</main>") == f"{long}\n{end}"


def test_short_parts_of_an_article_stay():
    long, items = "long text " * 40 + "end", [f"item {n} of a list in the text" for n in range(10)]
    parts = (f"<p>{long}</p>" * 3 + "<h2>Heading</h2><ul>" + "".join(f"<li>{item}</li>" for item in items)
             + "</ul><table><tr><td>1</td><td>2</td></tr></table><blockquote>Quote</blockquote>"
             "<div><div>Note</div></div>")
    want = "\n".join([long] * 3 + ["Heading", *items, "1", "2", "Quote", "Note"])
    menu = "<div><ul><li><a href=/>Home</a></li><li><a href=/news>News</a></li></ul></div>"
    for start, stop in (("<div>", "</div>"), ("<div><div>", "</div></div>"), ("", "")):
        assert webpage.main_text(f"<body>{menu}{start}{parts}{stop}{menu}</body>") == want


BASE = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def test_fixed_formats_match_their_patterns(spark):
    random = np.random.default_rng(3)
    letters = list("a1234567890@@..-- +()")
    for _ in range(3000):
        text = "".join(random.choice(letters, random.integers(0, 60)))
        want = []
        for kind, pattern in enumerate(BASE.values()):
            for match in re.finditer(pattern, text):
                digits = [int(d) for d in re.sub("[^0-9]", "", match[0])]
                if (kind == 0 or kind == 1 and all(int(p) < 256 for p in match[0].split("."))
                        or kind == 2 and 14 <= len(digits) <= 19 and personal.passes_luhn(digits)
                        or kind == 3 and 10 <= len(digits) <= 15):
                    want.append((match.start(), kind, match.end()))
        assert personal.format_spans(text) == sorted(want)
    assert personal.format_spans("0" * 5000 + "1.2.3.4") == [(0, 1, 5007)]
    assert personal.passes_luhn([7, 9, 9, 2, 7, 3, 9, 8, 7, 1, 3])
    assert not personal.passes_luhn([7, 9, 9, 2, 7, 3, 9, 8, 7, 1, 0])


def test_personal_data_is_counted_by_kind(spark, tmp_path):
    texts = ["ann@mail.example, joe@mail.example and 10.0.0.1", "+1 202 555 0143 or 4111 1111 1111 1111",
             "+1 202 555 0143, +1 202 555 0144, +1 202 555 0145", "nothing", None]  # made up for this test
    spark.createDataFrame([(i, text) for i, text in enumerate(texts)], "doc_id long, text string") \
        .write.parquet(f"{tmp_path}/documents.parquet")
    counts = {row["doc_id"]: tuple(row[f"n_{kind}"] for kind in BASE)
              for row in personal.document_personal_data(spark, str(tmp_path)).collect()}
    assert counts == {0: (2, 1, 0, 0), 1: (0, 0, 1, 1), 2: (0, 0, 0, 3), 3: (0, 0, 0, 0), 4: (0, 0, 0, 0)}


def test_looser_personal_data_is_added_and_look_alikes_are_not(spark, docs, nothing):
    for frame in (docs, nothing):
        model = personal.fit(frame)
        texts = ["call me at (212) 555-1234 today", "order 2212512345 on 2024-05-01", ""]
        added = model.added(texts, [personal.format_spans(text) for text in texts])
        assert added == [[(11, 3, 25)], [], []]
    found = docs.select(personal.find(spark, model, F.col("text")).alias("f")).select("f.*").collect()
    assert len(found) == len(DOCS)


def test_a_corpus_full_of_national_numbers_has_them_added(spark):
    random = np.random.default_rng(4)

    def number(pattern):  # made up for this test
        return re.sub("9", lambda _: str(random.integers(10)), pattern)

    patterns = ("(999) 555-9999", "999-555-9999", "(999) 555-9999", "999.555.9999")
    rows = [(f"{WORDS[n % 13]} {WORDS[n % 11]} call {number(patterns[n % 4])} {WORDS[n % 7]} "
             f"order {number('9999999999')} on 2024-05-01, +1 {number('999 555 9999')}",)
            for n in range(6000)]
    model = personal.fit(spark.createDataFrame(rows, "text string"))
    texts = ["call me at (212) 555-1234 today", "order 2212512345 on 2024-05-01", *[row[0] for row in rows[:200]]]
    added = model.added(texts, [personal.format_spans(text) for text in texts])
    assert added[:2] == [[(11, 3, 25)], []]
    assert all([text[start:end] for start, _, end in spans] == [re.search("call ([^a-z]+) ", text)[1]]
               for text, spans in zip(texts[2:], added[2:]))


def test_language_of_held_out_documents(spark, data_root, docs, nothing):
    rows = langid.document_languages(spark, data_root).join(
        spark.read.parquet(f"{data_root}/documents.parquet"), "doc_id")
    held = rows.where("held_out AND lang IS NOT NULL AND lang_pred <> 'und'").toPandas()
    assert len(held) > 20 and (held["lang"] == held["lang_pred"]).mean() > 0.95
    assert rows.where("score < 0 OR score > 1").count() == 0
    model = langid.fit(docs)
    found = docs.select("doc_id", langid.detect(spark, model, F.col("text")).alias("f")).collect()
    without = {row["doc_id"] for row in found if row["f"]["language"] == langid.UNDETERMINED}
    assert without == {3, 4, 5, 12}
    empty = langid.fit(nothing)
    assert {row[0]["language"] for row in docs.select(
        langid.detect(spark, empty, F.col("text"))).collect()} == {langid.UNDETERMINED}


def test_languages_full_of_copies_are_learned(spark):
    texts = [(n, f"{WORDS[n]} {WORDS[n + 1]} and the {WORDS[n + 2]}", "en") for n in range(10)]
    texts += [(n, f"le {word} dans la maison avec {word}eau", "fr") for n, word in enumerate(WORDS[:10])]
    rows = spark.createDataFrame(texts, "n int, text string, lang string").crossJoin(
        spark.range(500).select("id"))
    numbers = spark.range(5000).select(F.col("id").cast("string").alias("text"), F.lit("fr").alias("lang"))
    model = langid.fit(rows.select("text", "lang").unionByName(numbers), per_language=20)
    assert model.members == [["en"], ["fr"]]
    want = [lang for _, _, lang in texts]
    assert model.predict([text for _, text, _ in texts])["language"].tolist() == want


def test_texts_are_read_by_the_language_functions_once(spark, docs):
    model = langid.fit(docs)
    found = docs.select("doc_id", langid.detect(spark, model, F.col("text"))["language"].alias("found"))
    plan = found.where(F.col("found") != "und")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1


def test_letters_of_long_texts_are_counted_in_pieces(monkeypatch):
    text = "Ünter the Brücke " * 50
    whole = langid.letter_counts(text)
    for size in (1, 2, 7, 849, 850, 851, 852):
        monkeypatch.setattr(langid, "CHARACTERS_AT_ONCE", size)
        assert (langid.letter_counts(text) == whole).all()


def test_mixing_passes_any_column_on_and_keeps_to_the_limit(spark):
    rows = [(n, "word " * (n % 4), "big" if n % 50 else "small", n, "t", "h") for n in range(600)]
    frame = spark.createDataFrame(
        rows, "doc_id long, text string, source string, repeats long, threshold string, hash string")
    mixed = mixture.mix(frame, weights=(1, 9), share=1.5, most_repeats=2)
    assert mixed.columns == frame.columns
    taken = Counter(tuple(row) for row in mixed.collect())
    assert set(taken) <= set(rows) and max(taken.values()) == 2
    assert {n for row, n in taken.items() if row[2] == "small"} == {2}


def test_equal_vectors_are_compared_once(spark, monkeypatch):
    random = np.random.default_rng(8)
    few = random.normal(size=(12, 8))
    few[1] = few[0] + 0.01
    many = few[random.integers(0, 12, 4000)]
    monkeypatch.setattr(vectors, "HELD_PAIRS", 10)
    frame = spark.createDataFrame([(n, row.tolist()) for n, row in enumerate(many)],
                                  "vec_id long, embedding array<double>")
    unit = many / np.linalg.norm(many, axis=1, keepdims=True)
    near = unit @ unit.T >= vectors.THRESHOLD
    found = sorted(vectors.near_duplicates(frame).collect())
    assert [row["n_links"] for row in found] == (near.sum(axis=1) - 1).tolist()
    assert [row["component_id"] for row in found] == near.argmax(axis=1).tolist()


def test_ratios_choose_the_text_and_articles_set_its_edges():
    long = "long text " * 40 + "end"
    body = f"<p>{long}</p><p>{long}</p><p>A short end.</p>"
    teaser = "<article><a href=/>Read this too</a></article>"
    want = f"{long}\n{long}\nA short end."
    assert webpage.main_text(f"<body><div>{body}</div><div>{teaser * 3}</div></body>") == want
    assert webpage.main_text(f"<body><p>Site name</p><article>{body}</article><p>{'x' * 60}</p></body>") == want


def test_labels_and_drawings_in_the_text():
    long = "long text " * 40 + "end"
    page = f"<article><p>{long}</p><p>Press the <label>Go</label> key</p>%s<p>Last.</p></article>"
    want = f"{long}\nPress the Go key\nLast."
    assert webpage.main_text(page % "<svg><title>drawing</title>") == want
    assert webpage.main_text(page % "<svg><text>drawing</text></svg>") == want
    assert webpage.main_text(page % "<form><label>Name</label> here <input></form>") == want


def test_formats_outside_the_training_examples(nothing):
    """Precision and recall on made-up texts whose formats no example for training has."""
    random = np.random.default_rng(12)
    personal_data = ("whatsapp 99 5559 9999", "ring me, 01999 960999", "call: 06.99.99.99.99", "fax (099) 9999 999",
                     "john [at] example.com", "write to lee {at} example.org", "llame al 999 99 99 99",
                     "my cell is 999-5559999", "sue (at) post [dot] example [dot] com")
    others = ("lot no. 999-999-9999", "parcel 99 9999 9999", "isbn 9-999-99999-9", "charge 0999-999999",
              "born 09.09.1999", "ref. 99/999/9999", "model 999.999.9999", "arrive at noon.then", "99999999 units")
    model = personal.fit(nothing)
    found = {True: 0, False: 0}
    for patterns, wanted in ((personal_data, True), (others, False)):
        for pattern in patterns * 20:
            text = f"und {re.sub('9', lambda _: str(random.integers(10)), pattern)} sur."
            found[wanted] += bool(model.added([text], [personal.format_spans(text)])[0])
    recall = found[True] / (20 * len(personal_data))
    precision = found[True] / (found[True] + found[False])
    assert recall > 0.8 and precision > 0.9, (recall, precision)
