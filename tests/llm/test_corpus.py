"""Corpus operators against brute-force versions, round trips and held-out accuracy, on small made-up rows."""

from __future__ import annotations

import contextlib
import hashlib
import io
import math
import os
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lakewright.llm import (
    class_model,
    components,
    fingerprints,
    jobs,
    language,
    main_text,
    near_copies,
    packing,
    sanitise,
    top_scores,
    url_rules,
    word_bpe,
)
from lakewright.llm.batches import stored

# Invented texts: a null, blanks, repeats, symbols outside the common scripts, and one without any white space.
ODD = [None, "", "   ", "one", "one", "Été, it's 12½ €", "漢字 かな 한국어 😀", "a" * 3000, "x <|endoftext|> y", "\x1c\x85\u2003z"]


def documents(spark, texts=ODD):
    """Documents with an extra column whose name is also used inside operators."""
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, row string")


def model(name):
    return jobs.tokenizer_file(name)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoding_equals_the_tokenizers_library(spark, name):
    tokenizers = pytest.importorskip("tokenizers")
    expected = tokenizers.Tokenizer.from_str(model(name))
    for r in word_bpe.encode_texts(documents(spark), model(name)).collect():
        ids = expected.encode(ODD[r.doc_id] or "", add_special_tokens=False).ids
        assert list(r.ids) == ids
        assert r.decoded == expected.decode(ids, skip_special_tokens=False)


def test_packing_places_every_token_once(spark):
    texts = [*ODD, *("word " * n for n in range(0, 3000, 37))]
    rows = packing.pack_documents(documents(spark, texts), model("byte_bpe_50k.json"), capacity=256).collect()
    bpe, ends, lengths = word_bpe.WordBpe(model("byte_bpe_50k.json")), {}, []
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
        ids = bpe.encode([texts[r.doc_id] or ""])[0] + bytes(4)
        assert zlib.crc32(ids[4 * r.start : 4 * (r.start + r.length)]) == r.ids_crc32
        lengths.append(r.length)
    assert max(ends.values()) <= 256
    assert len(ends) <= math.ceil(packing.least_tokens(np.array(lengths), 256) / 256) + 1
    assert packing.pack_documents(documents(spark, []), model("byte_bpe_50k.json")).count() == 0


def test_longest_rule_decides(spark):
    urls = [None, "", "no-scheme/x", "http://A.Example.org/es/1?q", "x://example.org", "x://b.com/a/b#c", "x://com.b/a", "x://b.com/a/b#c"]
    pages = spark.createDataFrame([(i, u, "h") for i, u in enumerate(urls)], "page_id long, url string, host string")
    rules = [("org", "/", "allow"), ("EXAMPLE.org", "/es/", "block"), ("com", None, "block"), ("b.com", "/a", "allow"), (None, "/", "block")]
    found = url_rules.judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string"))
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in found.collect()}
    assert got[3] == ("a.example.org", "/es/1", "example.org/es/", "block")
    assert got[4] == ("example.org", "", None, "allow")
    assert got[5] == got[7] == ("b.com", "/a/b", "b.com/a", "allow")
    assert [got[i] for i in (0, 1, 2)] == [("", "", None, "allow")] * 3
    assert got[6][2] is None


# What the patterns mean, written plainly.
PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind, value):
    digits = [int(c) for c in value if c.isdigit()]
    if kind == "ip":
        return all(int(p) <= 255 for p in value.split("."))
    if kind == "card":
        return 13 <= len(digits) <= 19 and sum(sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(digits[::-1])) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def test_personal_data_is_found_and_masked(spark):
    # Invented addresses and numbers.
    texts = ["a@b.c_d@e.f 😀.x@y.z", "1.2.3.4.5.6.7.8 256.1.1.1", "4111 1111 1111 1111 or 4111-1111-1111-1112", "call +1 (555) 123-4567.", *ODD]
    for r in sanitise.find_personal_data(documents(spark, texts)).collect():
        text = texts[r.doc_id] or ""
        expected = [(k, *m.span()) for k, p in PLAIN.items() for m in re.finditer(p, text) if valid(k, m[0])]
        assert [(s.kind, s.start, s.end) for s in r.spans] == expected
        assert all(text[a:b] not in r.clean_text for _, a, b in expected)
        assert expected or r.clean_text == text


def test_words_that_disclose_a_value_are_found(spark):
    # Invented: one made-up name always stands by the same made-up address, the other words stand everywhere.
    texts = [f"note {i} zebulon wrote from z@example.test about case{'abcdefgh'[i]}" for i in range(5)]
    texts += [f"somebody wrote from {c}@example.test about a case" for c in "abcdefghijk"] + ["about what they wrote"] * 9
    found = sanitise.find_personal_data(documents(spark, texts)).collect()
    terms = {s.value for r in found for s in r.spans if s.kind == "term"}
    assert "zebulon" in terms and not terms & {"wrote", "from", "about"}


def test_names_beside_rare_values_and_in_copied_letters_are_found(spark):
    # Invented: a name beside an address that occurs once, and one said twice in each of three letters with many copies.
    texts = ["yolanda wrote from y@example.test about a case"]
    texts += [f"letter {c * 3} from xaver at x@example.test {'about a case ' * 9} yours xaver" for c in "abc"] * 20
    texts += [f"somebody{c} wrote a letter from here about a case at home, yours {c}" for c in "abcdefghijklmnopqrstuvwxyz" * 2]
    texts += [f"they wrote {i} letters from home about a case at yours" for i in range(200)]
    found = sanitise.find_personal_data(documents(spark, texts)).collect()
    terms = {s.value for r in found for s in r.spans if s.kind == "term"}
    assert {"yolanda", "xaver"} <= terms and not terms & {"wrote", "from", "about", "case", "yours", "letter"}


def test_near_copies_equal_brute_force(spark):
    draw = np.random.default_rng(1)
    words = [f"w{i}" for i in range(5000)]
    texts = [*ODD, None]
    for _ in range(12):
        base = draw.choice(words, 120).tolist()
        for edits in (0, 0, 1, 2, 3, 4, 6, 9):
            copy = list(base)
            for at in draw.integers(0, 120, edits):
                copy[at] = str(draw.choice(words))
            texts.append(" ".join(copy))
    shingles = []
    for text in texts:
        w = (text or "").split()
        shingles.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else {text or ""})
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if len(shingles[a] & shingles[b]) >= 0.8 * len(shingles[a] | shingles[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    found = {r.doc_id: r.class_id for r in near_copies.copy_classes(documents(spark, texts)).collect()}
    assert [found[i] for i in range(len(texts))] == group


def test_copies_that_repeat_a_passage_are_found(spark):
    # Invented texts: of each pair, one says a passage once and the other 300 times.
    texts = []
    for pair in range(12):
        others, passage = (" ".join(f"{c}{pair}x{i}" for i in range(n)) + " " for c, n in (("o", 100), ("p", 40)))
        texts += [others + passage, others + passage * 300]
    found = near_copies.copy_classes(documents(spark, texts)).collect()
    assert {r.doc_id: r.class_id for r in found} == {i: i // 2 * 2 for i in range(24)}


def test_near_copies_are_found_in_short_steps(spark, monkeypatch):
    # The driver plans and compiles each step as a whole, so long plans take its memory however few rows there are.
    lengths = []

    def measured(df, name):
        with contextlib.redirect_stdout(io.StringIO()) as plan:
            df.explain()
        lengths.append(len(plan.getvalue().splitlines()))
        return stored(df, name)

    for module in (components, near_copies):
        monkeypatch.setattr(module, "stored", measured)
    texts = [" ".join(f"w{i}" for i in range(start, start + 60)) for start in (0, 1, 2, 500, 501)]
    found = near_copies.copy_classes(documents(spark, texts)).collect()
    assert {r.doc_id: r.class_id for r in found} == {0: 0, 1: 0, 2: 0, 3: 3, 4: 3}
    assert max(lengths) < 60


def test_fingerprints_tell_like_texts(spark):
    texts = ["red green blue " * 40, "red green blue " * 40, " ".join(f"w{i}" for i in range(400)), *ODD]
    rows = {r.doc_id: r for r in fingerprints.edited_likeness(documents(spark, texts)).collect()}
    for i, text in enumerate(t or "" for t in texts):
        half, following = len(text) // 2, texts[(i + 1) % len(texts)] or ""
        assert rows[i].edited == text[: len(text) - half] + following[:half]
        assert rows[i].n_chars == len(text)
    assert rows[0].fingerprint == rows[1].fingerprint and rows[0].near_next == 1
    assert 0.2 < rows[2].near_edited < 0.8 and rows[2].near_next < 0.05


def test_top_scores_equal_brute_force(spark):
    draw = np.random.default_rng(2)
    vectors = draw.integers(-9, 9, (300, 6)).tolist()
    rows = [*enumerate(vectors), (500, None), (501, [1, None, 3, 4, 5, 6]), (None, vectors[0])]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    found = top_scores.top_scores(table, table.where("vec_id % 50 = 0"), k=7).collect()
    got = {(r.query_id, r.rank): (r.vec_id, r.score) for r in found}
    for q in range(0, 300, 50):
        best = sorted((-int(np.dot(vectors[q], v)), i) for i, v in enumerate(vectors) if i != q)[:7]
        assert [got[q, n + 1] for n in range(7)] == [(i, -s) for s, i in best]
    assert len(got) == 42


def test_main_text_leaves_boilerplate_out():
    # Invented pages.
    marked = (
        '<title>T</title><nav><a>menu</a></nav><form><main><h1>Head</h1><p>Some <b>bo</b>ld &amp; text<aside>no</aside>'
        '<script>var a="</p>";</script><p>end 1 < 2</main></form><div class="comments"><article>nice</article></div>'
    )
    assert main_text.main_text(marked, {}) == "Head\nSome bold & text\nend 1 < 2"
    plain = '<div id="sidebar"><p>no</p></div><div><p>First one</p><ul><li>a <li>b</ul></div><footer>no</footer>'
    assert main_text.main_text(plain, {"p": 0.9}) == "First one\na\nb"
    assert [main_text.main_text(p, {}) for p in ("", "<!-- x", "<script>x", "<p <p")] == [""] * 4


def test_boilerplate_does_not_part_the_text():
    # Invented pages: long boxes with many links between two parts of one text.
    links = '<div class="related"><ul>' + "<li><a>one more link</a></li>" * 400 + "</ul></div>"
    for first, last in ((100, 300), (300, 100)):
        parts = f"<p>{'a ' * first}</p>{links}<p>{'b ' * last}</p>"
        for page in (f"<div>{parts}</div>", f"<p>out</p><article>{parts}</article>"):
            assert main_text.main_text(page, {"p": 0.9}).split() == ["a"] * first + ["b"] * last


def test_tokens_of_whole_columns_equal_those_of_single_texts():
    texts = [*ODD, " \tTwo  Été\x0b\x00x \r\n", "é", "one É one", None]
    expected = [class_model.words_of(t or "") for t in texts]
    listed = [b"one", "été,".encode(), b"two"]
    column = pa.array(["left out", *texts])[1:]
    tokens, lengths, others = class_model.Numbered(listed, 5)(column)
    numbers = {w: listed.index(w) if w in listed else 5 + class_model.ending(w) for ws in expected for w in ws}
    end = 5 + class_model.ENDING_UNITS
    assert tokens.tolist() == [n for ws in expected for n in (*map(numbers.get, ws), end)]
    assert lengths.tolist() == [len(ws) + 1 for ws in expected]
    assert others.to_pylist() == [w for ws in expected for w in ws if w not in listed]
    assert [len(x) for x in class_model.Numbered([], 0)(pa.array([], pa.string()))] == [0, 0, 0]


def test_class_model_counts_and_beats_word_counts(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text")
    training = docs.where("doc_id % 7 <> 2")
    rows = class_model.score_texts(docs, training).collect()
    texts = {r.doc_id: [*class_model.words_of(r.text or ""), None] for r in docs.collect()}
    counts = Counter(w for i, ws in texts.items() if i % 7 != 2 for w in ws)
    total = sum(counts.values())
    for r in rows:
        words = texts[r.doc_id]
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(w in counts for w in words), total)
        assert r.base_score == pytest.approx(base)
    held = [r for r in rows if r.doc_id % 7 == 2]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)
    assert class_model.score_texts(documents(spark), documents(spark, [])).count() == len(ODD)


def test_class_model_equals_brute_force(spark, sf001, monkeypatch):
    """With room for few listed words, so that most are joined; some words occur in no training text."""
    monkeypatch.setattr(class_model, "HELD_WORDS", 700)
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text")
    training = docs.where("doc_id % 7 <> 2")
    words, _, context, kinds = class_model.learn_classes(training.select("text"))
    class_of, listed = {bytes(r.word): r["class"] for r in kinds.collect()}, {w: i for i, w in enumerate(words)}
    texts = {r.doc_id: [*class_model.words_of(r.text or ""), b""] for r in docs.collect()}

    def as_context(word):
        return context[-1 if not word else listed.get(word, len(words) + class_model.ending(word))]

    counts, follows = Counter(), Counter()
    for i, ws in texts.items():
        if i % 7 != 2:
            counts.update(ws)
            follows.update((as_context(a), class_of[b]) for a, b in zip([b"", *ws], ws))
    after, sizes = Counter(), Counter(class_of[w] for w in counts)
    for (a, b), n in follows.items():
        after[a] += n
        sizes[b] += n
    assert len({class_of[w] for w in counts if w not in listed}) > 20
    for r in class_model.score_texts(docs, training).where("doc_id < 300").collect():
        score, before = 0.0, b""
        for word in texts[r.doc_id]:
            a, b = as_context(before), class_of.get(word, as_context(word))
            score += math.log10((follows[a, b] + 0.1) / (after[a] + 0.1 * class_model.CLASSES) * (counts[word] + 1) / (sizes[b] + 1))
            before = word
        assert r.score == pytest.approx(score)


def test_fingerprints_estimate_the_weighted_similarity(spark):
    """Made-up texts of frequent and rare words; pairs share part of their words, or have half of each count."""
    draw, rows, expected = np.random.default_rng(5), [], []
    for i in range(300):
        a, b = (Counter(f"{i}w{w}" for w in draw.zipf(1.3, 400) if w < 10**6) for _ in range(2))
        b = Counter({w: n // 2 for w, n in a.items()}) if i % 3 == 0 else b + a if i % 3 == 1 else b
        a = Counter({w: n // 2 * 2 for w, n in a.items()}) if i % 3 == 0 else a
        expected.append((a & b).total() / (a | b).total())
        rows.append((i, " ".join(a.elements()), " ".join(b.elements())))
    table = spark.createDataFrame(rows, "id long, a string, b string")
    marked = fingerprints.with_fingerprint(fingerprints.with_fingerprint(table, "a", "x"), "b", "y")
    found = dict(marked.select("id", fingerprints.likeness(F.col("x"), F.col("y"))).collect())
    errors = np.array([found[i] - expected[i] for i in range(300)])
    assert expected[0] == 0.5
    assert np.abs(errors.reshape(-1, 3).mean(axis=0)).max() < 0.01 and errors.std() < 0.05


def test_languages_are_told_apart(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text", "lang")
    found = language.identify(docs.where("doc_id % 3 = 1"), docs.where("doc_id % 3 <> 1"), keep=("doc_id", "lang"))
    rows = found.collect()
    assert sum(r.lang == r.lang_pred for r in rows) > 0.97 * len(rows)
    odd = {r.doc_id: r for r in language.identify(documents(spark), docs).collect()}
    assert [odd[i].lang_pred for i in (0, 1, 2)] == ["und"] * 3 and odd[3].lang_pred != "und"
    unlabelled = language.identify(documents(spark), docs.where("false")).collect()
    assert {r.lang_pred for r in unlabelled} == {"und"}


def test_language_identification_sends_a_kept_text_once(spark, capsys):
    docs = documents(spark)
    found = language.identify(docs, docs.withColumn("lang", F.lit("en")), keep=("doc_id", "text"))
    assert sorted((r.doc_id, r.text) for r in found.collect()) == list(enumerate(ODD))
    found.explain()
    sent = re.search(r"MapInArrow run\((.*?)\)", capsys.readouterr().out)[1]
    assert sent.count("text#") == 1


def test_jobs_run_on_odd_rows(spark, data_root):
    folder = os.path.join(data_root, "odd")
    if not os.path.isdir(folder):
        pytest.skip("no table with odd rows")
    coded = jobs.encoded_documents(spark, folder).where("n_tokens = 0").first()
    assert coded.ids_sha256 == hashlib.sha256(b"").hexdigest()
    assert jobs.page_texts(spark, folder).where("text is null").count() == 0


def test_pipeline_keeps_one_of_each_class(spark, sf001):
    import corpus_pipeline

    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, sf001)
        assert kept.columns == docs.columns, name
        docs = kept
    packed = corpus_pipeline.run(spark, sf001)
    assert packed.select("doc_id").distinct().count() == docs.count()


def test_pipeline_hands_texts_to_python_in_small_batches(spark, sf0001, monkeypatch):
    import corpus_pipeline

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], ["bytes"])

    long = spark.range(0, 1500, 1, 1).select("id", F.repeat(F.lit("ten bytes "), 1000).alias("text"))
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    for stage in (corpus_pipeline.identify_languages, corpus_pipeline.pack_sequences):
        spark.conf.unset(corpus_pipeline.BATCH_BYTES)
        stage(spark, docs, sf0001)
        found = [r.bytes for r in long.mapInArrow(sizes, "bytes long").collect()]
        assert sum(found) > 15_000_000 and max(found) < 5_000_000, stage.__name__

    spark.conf.set(corpus_pipeline.BATCH_BYTES, "32m")
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[:1])
    corpus_pipeline.run(spark, sf0001)
    assert spark.conf.get(corpus_pipeline.BATCH_BYTES) in ("32m", "33554432b")
    spark.conf.unset(corpus_pipeline.BATCH_BYTES)


def test_near_copy_removal_keeps_one_row_of_each_text(spark, sf001):
    import corpus_pipeline

    # Invented texts: a row loaded twice, copies without a number, and a number that two different texts share.
    one, two, three = (" ".join(f"{c}{i}" for i in range(40)) for c in "abc")
    rows = [(1, one), (1, one), (None, two), (None, two), (7, one), (7, three)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_near_copies(spark, docs, sf001).collect()
    assert sorted((r.text, r.doc_id) for r in kept) == [(one, 1), (two, None), (three, 7)]
