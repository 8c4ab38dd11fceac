"""The corpus operators against direct computations. All texts are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from stationflow.llm import components, decontamination, fingerprints, language, licenses, mixing, passages, simhash, token_counts, toxicity, warc
from stationflow.llm.ranges import range_bounds
from stationflow.session import new_folder

WORDS = [a + b for a in ("ba", "do", "ki", "lu", "me", "ro") for b in ("n", "sta", "vel", "ü", "ptic", "xo")]


def _text(seed: int, words: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=words))


@pytest.fixture(scope="module")
def rows():
    """Odd documents: null, empty, blank, repeated rows, copies, shared passages, one long text."""
    shared = _text(99, 60)
    texts = [None, "", " \n\t", "one", _text(1, 80), _text(1, 80), _text(2, 80) + "!", _text(2, 80)]
    texts += [f"{_text(n, 30)} {shared} {_text(n + 50, 30)}" for n in range(3, 9)] + ["ab " * 300, _text(7, 5000), "é" * 301]
    return [(i, text, "en", f"s{i % 3}" if i % 4 else None, 1) for i, text in enumerate(texts)] + [(4, texts[4], "en", "s1", 1)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, spans int").repartition(3)


def test_repeated_passages_match_brute_force(docs, rows):
    found = Counter(map(tuple, passages.cut_repeated_passages(docs).select("doc_id", "cut.kept", "cut.n_removed").collect()))
    data = [(text or "").encode() for _, text, *_ in rows]
    starts = Counter(text[i : i + 200] for text in data for i in range(len(text) - 199))
    expected = Counter()
    for (doc_id, *_), text in zip(rows, data):
        gone = set()
        for i in range(len(text) - 199):
            if starts[text[i : i + 200]] > 1:
                gone.update(range(i, i + 200))
        expected[doc_id, bytes(b for i, b in enumerate(text) if i not in gone), len(gone)] += 1
    assert {(a, bytes(b), c): n for (a, b, c), n in found.items()} == expected


def test_near_duplicates_match_brute_force(docs, spark):
    base = random.Random(3).getrandbits(62)
    values = [0, base] + [base ^ (1 << i) ^ (1 << (i + 20)) for i in range(40)] + [random.Random(n).getrandbits(62) for n in range(200)]
    table = spark.createDataFrame([(i, v) for i, v in enumerate(values)] + [(999, 0)], "doc_id long, fingerprint long")
    found = {row["doc_id"]: row["component_id"] for row in simhash.near_duplicates(table).collect()}
    lowest = dict(enumerate(values)) | {999: 0}
    label = {i: i for i in lowest}
    for _ in lowest:
        after = {i: min(label[j] for j in lowest if (lowest[i] ^ lowest[j]).bit_count() <= 3) for i in lowest}
        if after == label:
            break
        label = after
    assert found == label
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == kept.select("doc_id").distinct().count()


def test_pipeline_stages_take_odd_rows_and_any_columns(spark, docs):
    spark.createDataFrame([("q", _text(5, 12))], "item_id string, text string").write.parquet(f"{(tables := new_folder(spark, 'tables'))}/benchmark.parquet")
    kept = docs.withColumns({"n_chars": F.length("text"), "size": F.lit("mine"), "found": F.lit(7), "fingerprint": F.lit("x")})
    for name, stage in corpus_pipeline.STAGES:
        for table in (kept, kept.limit(0)):
            after = stage(spark, table, tables)
            assert after.columns[: len(kept.columns)] == kept.columns, name
            assert {(r["size"], r["found"], r["fingerprint"]) for r in after.collect()} <= {("mine", 7, "x")}
        kept = stage(spark, kept, tables)
    assert kept.count() > 0


def test_language_stage_drops_texts_in_no_known_language(spark):
    texts = [_text(seed, 80) for seed in range(20)] + ["Добро пожаловать в наш город, где всегда светит солнце и поют птицы. " * 3, "Привет", "123", None]
    docs = spark.createDataFrame([(n, text, "en" if n < 20 else None) for n, text in enumerate(texts)], "doc_id long, text string, lang string")
    kept = corpus_pipeline.identify_language(spark, docs, "")
    assert sorted(r["doc_id"] for r in kept.collect()) == [*range(20), 21]


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101)], "a long, b long")
    found = dict(map(tuple, components.connected_components(edges).collect()))
    assert found == {i: 0 for i in range(1, 61)} | {101: 100}
    nodes, roots = components.spanning_stars(np.array([5, 6]), np.array([6, 7]))
    assert list(zip(nodes, roots)) == [(6, 5), (7, 5)]


def test_benchmark_spans_point_at_the_original_text(spark):
    item = " ".join(word for word in WORDS if word.isascii())
    text = "É, " + item.upper().replace(" ", ",  ") + " end"
    docs = spark.createDataFrame([(1, text), (2, None), (3, "ki ban")], "doc_id long, text string")
    items = spark.createDataFrame([("q", item), ("short", "ki-ban"), ("empty", "!"), (None, None)], "item_id string, text string")
    found = {row["doc_id"]: row["found"] for row in decontamination.find_items(docs, items, block_bytes=10).collect()}
    (span,) = found[1]["spans"]
    assert found[1]["items"] == ["q"]
    assert text[span["start"] : span["end"]].lower().startswith(WORDS[0])
    assert (found[2]["n_words"], found[3]["items"], found[3]["n_hit"]) == (0, ["short"], 2)


def test_mix_comes_near_its_targets_and_repeats(spark):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 4 > 0, F.concat(F.lit("s"), F.col("id") % 4)).alias("source"), (F.col("id") % 90).alias("size"), mixing.mixing_number("id").alias("number"))
    targets = mixing.source_targets(mixing.cyclic_weights(docs))
    mixed = mixing.mix_sources(docs, targets)
    for row in mixed.groupBy("source").agg(F.sum(F.col("size") * F.col("copies")).alias("taken"), F.first("target").alias("target"), F.max("copies").alias("most")).collect():
        assert abs(row["taken"] - row["target"]) <= 90 and row["most"] <= 3
    assert sorted(mixed.collect()) == sorted(mixing.mix_sources(docs, targets).collect())
    assert mixing.mix_sources(docs.limit(0), mixing.source_targets(mixing.cyclic_weights(docs.limit(0)))).count() == 0


def test_warc_round_trip_rolls_files_and_refers_to_the_first_copy(spark):
    pages = spark.createDataFrame([(3, "u v", "x" * 900), (1, None, "x" * 900), (2, "b", None), (5, "c", "é"), (5, "c", "é")], "page_id long, url string, html string")
    folder = new_folder(spark, "warc")
    manifest = warc.write_warc(pages, folder, shards=2, file_bytes=100)
    assert manifest.agg(F.sum("records")).first()[0] == 5 and manifest.count() >= 4
    found = sorted((r["page_id"], r["record_type"], r["refers_to"], r["payload_bytes"]) for r in warc.read_warc(spark, folder).collect())
    assert found == [(1, "response", None, 900), (2, "response", None, 0), (3, "revisit", 1, 900), (5, "response", None, 2), (5, "revisit", 5, 2)] or found[-2:] == [(5, "revisit", 5, 2), (5, "response", None, 2)]
    again = warc.write_warc(pages, new_folder(spark, "warc"), shards=2, file_bytes=100)
    assert sorted(manifest.collect()) == sorted(again.collect())


def test_range_bounds_split_a_crowded_key_region(spark):
    keys = spark.range(1000).union(spark.createDataFrame([(1 << 60,)], "id long")).selectExpr("id", "1L size")
    bounds = range_bounds(keys, "id", "size", 4)
    assert len(bounds) == 4 - 1 or len(bounds) == 4
    assert max(np.diff([0, *[b for b in bounds if b < 1000], 1000])) <= 251


def test_language_and_toxicity_hold_out(spark):
    tongues = {"xx": ["strudel", "kraft", "wurz"], "yy": ["ooloa", "aiea", "uahi"]}
    known = [(n, " ".join(random.Random(n).choices(words, k=20)), lang) for lang, words in tongues.items() for n in range(40)]
    model = language.fit_languages(spark.createDataFrame(known, "doc_id long, text string, lang string"))
    texts = spark.createDataFrame([("kraft wurz",), ("aiea ooloa",), ("12 !",), (None,)], "text string")
    assert [r[0]["lang_pred"] for r in texts.select(language.predict_language("text", model)).collect()] == ["xx", "yy", "und", "und"]
    labelled = [(n, _text(n, 40) + (" grumbol vexlar" if n % 5 == 0 else ""), int(n % 5 == 0)) for n in range(300)]
    table = spark.createDataFrame(labelled, "doc_id long, text string, toxic int")
    marks = toxicity.fit_toxicity(table.select("doc_id", "text"), table.select("doc_id", "toxic"))
    bad, good, empty = marks.score([_text(900, 40) + " vexlar grumbol", _text(901, 40), None])
    assert bad > 0.5 > good and empty < 0.5


def test_licence_of_each_line(spark):
    docs = spark.createDataFrame([(1, "Hello\n  released under the MIT license!"), (2, None), (3, "")], "doc_id long, text string")
    assert [(r["doc_id"], r["line"], r["license"]) for r in licenses.license_lines(docs).collect()] == [(1, 2, "MIT")]


def test_licences_in_any_place_and_wording(spark):
    texts = {
        "Licensed under the MIT License.": [(1, "MIT")],
        "Read me.\n\nAll of this is licensed under the Apache\nLicense, Version 2.0, but the fonts are\navailable under the ISC licence.": [(3, "Apache-2.0"), (5, "ISC")],
        licenses.NOTICES["MIT"][-1].replace(", to ", ",\n# to ") + ", and to permit persons": [(1, "MIT")],
        "(c) A. Writer\n" + licenses.NOTICES["BSD-3-Clause"][-1].replace("the copyright holder", "A. Writer"): [(2, "BSD-3-Clause")],
        "x = 1\n" + licenses.NOTICES["GPL-2.0-or-later"][0].replace("GNU", "GNU\n *"): [(2, "GPL-2.0-or-later")],
        "The licence of this house and of its version 2.0 are under review": [],
    }
    found = licenses.license_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert [sorted((r["line"], r["license"]) for r in found if r["doc_id"] == n) for n in range(len(texts))] == list(texts.values())


def test_fingerprints_tell_edits_from_other_texts(spark):
    lexicon = np.empty(0, np.uint64)
    texts = [" ".join(f"w{n}" for n in range(start, start + 60)) for start in (0, 30, 500)]
    a, b, c = (fingerprints.fingerprint_text(text, lexicon) for text in texts)
    table = spark.createDataFrame([(a, a), (a, b), (a, c)], "x string, y string")
    same, edited, other = (row[0] for row in table.select(fingerprints.likeness("x", "y")).collect())
    assert same == 1 and edited > other


def test_texts_fingerprinted_together_get_the_fingerprints_they_have_alone(monkeypatch):
    texts = [None, "", "- -", *(_text(n, n % 90) for n in range(200)), "Ärger ärger ärger"]
    terms = np.unique(np.concatenate([fingerprints.text_terms(text) for text in texts]))
    monkeypatch.setattr(fingerprints, "_CHUNK_TEXTS", 60)
    for lexicon in (terms[::2], terms):
        subsets = fingerprints._subsets(lexicon)
        together = list(fingerprints.fingerprint_texts(texts, pd.Index(lexicon), subsets))
        assert together == [fingerprints.fingerprint_text(text, lexicon) for text in texts]
        # each part is the hash of the sorted terms that its subset shares with the text
        for text, found in list(zip(texts, together))[::20]:
            for part in range(0, fingerprints._PARTS, 5):
                shared = np.intersect1d(lexicon[(subsets == part).any(1)], fingerprints.text_terms(text))
                expected = xxhash.xxh3_64_intdigest(shared.tobytes()) & 0xFFFF | 1 if len(shared) else 0
                assert found[4 * part : 4 * part + 4] == f"{expected:04x}"


def test_copies_do_not_push_words_out_of_the_band(spark):
    texts = [f"own{n} shared{n // 4} everywhere" for n in range(40)]
    plain = spark.createDataFrame([(text,) for text in texts], "text string")
    copied = spark.createDataFrame([(text,) for text in texts + texts[:1] * 30 + texts[5:7]], "text string")
    expected = sorted(fingerprints.text_terms(" ".join(f"shared{n}" for n in range(10))))
    for docs in (plain, copied):
        assert fingerprints.frequency_band(docs, 0.05, 0.1).tolist() == expected


def test_token_trees_agree_with_counting_anew():
    encode = lambda texts: [sum(len(piece) for piece in text.split(" ")) + text.count(" ") * 2 for text in texts]
    random.seed(5)
    for words in (0, 1, 40, 400):
        text = _text(words, words)
        tree = token_counts.CountTree.of(token_counts.split_leaves(text), encode)
        for _ in range(60):
            at, removed = random.randint(0, len(text)), random.randint(0, 300)
            text, _ = tree.edit(text, at, removed, random.choice(["", " ", "  x ", _text(1, 70)]), encode)
            assert (tree.chars[1], tree.tokens[1]) == (len(text), encode([text])[0])


def test_a_small_edit_after_a_large_insert_encodes_little():
    encode = lambda texts: [text.count(" ") for text in texts]
    text = _text(3, 200)
    tree = token_counts.CountTree.of(token_counts.split_leaves(text), encode)
    text, _ = tree.edit(text, 500, 0, _text(4, 50_000), encode)
    for at in (0, 400, 150_000, len(text)):
        text, encoded = tree.edit(text, at, 1, "x", encode)
        assert encoded < 2000 and (tree.chars[1], tree.tokens[1]) == (len(text), text.count(" "))


def test_half_replaced_texts_stay_alike_and_others_do_not(spark):
    words = [f"w{n}" for n in range(3000)]
    lexicon = np.sort(np.array(fingerprints.text_terms(" ".join(words[:2000])), np.uint64))
    rows = []
    for seed in range(200):
        own, other = (random.Random(2 * seed + n).sample(words, 20 + 2 * seed) for n in (0, 1))
        texts = [" ".join(t) for t in (own, own[: len(own) // 2] + other[: len(own) // 2], ["rare", *map(str, range(seed, seed + 9))])]
        rows.append([fingerprints.fingerprint_text(text, lexicon) for text in texts])
    table = spark.createDataFrame(rows, "x string, y string, z string")
    found = table.select(fingerprints.likeness("x", "y"), fingerprints.likeness("x", "z"), fingerprints.likeness("z", "z")).collect()
    assert all(edited > 0 and other == 0 and same == 1 for edited, other, same in found)
    # texts without a word of the lexicon differ too
    assert len({row[2] for row in rows}) == 200
