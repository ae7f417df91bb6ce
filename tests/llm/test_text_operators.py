"""Text operators on small invented rows, against plain versions; null, empty and repeated rows included."""

import hashlib
import os
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tastekit.llm import archives, decontamination, jaccard, language_model, licenses, nearest, packing, secrets, tokens, toxicity, training_order

WORDS = [f"w{i}" for i in range(400)]


def texts(seed=1, n=60):
    rng = np.random.default_rng(seed)
    base = [" ".join(rng.choice(WORDS, rng.integers(30, 90))) for _ in range(n)]
    near = [t.replace(t.split()[5], "changed", 1) for t in base[:20]]
    return [*base, *near, base[0], base[1].upper(), "one two", "one two", "", None, " \n "]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts())], "doc_id long, text string, score string").cache()


def test_encoder_gives_the_tokenizer_ids():
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(tokens.default_tokenizer())
    encode = tokens.encoder(tokens.default_tokenizer()).encode
    for text in [*texts(), "a  b \n\n c", " x ", "it's 12é <|endoftext|> end"]:
        want = plain.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(encode(text), dtype="<u4").tolist() == want


def test_groups_equal_brute_force(docs):
    sets = {}
    for i, t in enumerate(texts()):
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
        sets[i] = {tuple(w[j : j + 4]) for j in range(max(1, len(w) - 3))} if w else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 85 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in jaccard.similar_groups(docs, 4, 85).collect()}
    assert got == {i: (len(s), group[i]) for i, s in sets.items()}


def test_packing_has_no_gap_and_no_loss(docs):
    pieces = packing.cut_pieces(docs, tokens.default_tokenizer(), capacity=64)
    packed = packing.pack_pieces(pieces, capacity=64, group_rows=50)
    assert packed.count() == pieces.count()
    sums = packed.groupBy("sequence_id").agg(F.sum("length").alias("used"), F.max(F.col("offset") + F.col("length")).alias("end"))
    assert sums.where("used <> end or used > 64").count() == 0


def test_edited_benchmark_passage_is_found(spark):
    item = "The quick brown fox jumps over the lazy dog while seven wizards quietly mix a strange potion in the old tower."
    edited = item.replace("quietly", "quitely").upper()
    rows = [(1, f"Before it. {edited} After."), (2, "Nothing of that kind is here, only other words about a tower."), (3, None), (4, "")]
    found = decontamination.find_passages(
        spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([(9, item), (8, None), (7, "")], "item_id long, text string")
    ).collect()
    assert [(r["doc_id"], r["item_id"]) for r in found] == [(1, 9)]
    assert rows[0][1][found[0]["start"] : found[0]["end"]] == edited


def test_archives_give_back_every_page(spark, tmp_path):
    same = "<p>" + "x" * 200
    pages = [(1, "http://a.example/1", same), (2, "http://b.example/é?q", same), (3, None, None), (4, "http://a.example/1", "short"), (5, "x", "short")]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    index = archives.build_index(archives.write_archives(df, str(tmp_path)), str(tmp_path))
    got = {r["page_id"]: r for r in archives.read_captures(df, index).collect()}
    for page_id, _, html in pages:
        payload = (html or "").encode()
        assert (got[page_id]["payload_bytes"], got[page_id]["payload_digest"]) == (len(payload), hashlib.sha256(payload).hexdigest())
    assert [got[i]["refers_to"] for i in range(1, 6)] == [None, 1, None, None, None]
    assert got[2]["record_type"] == "revisit" and got[4]["html"] == "short"


def test_largest_products_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = [[float(x) for x in v] for v in rng.normal(size=(300, 8))] + [[1.0] * 8] * 12
    odd = [(1000, None), (1001, [None] * 8), (1002, [float("nan")] * 8), (1003, [1.0])]
    df = spark.createDataFrame([*enumerate(vectors), *odd], "vec_id long, embedding array<double>")
    whole = np.floor(256 * np.array(vectors)).astype(int)
    want = set()
    for q in range(0, len(vectors), 50):
        others = sorted((-int(whole[q] @ v), i) for i, v in enumerate(whole) if i != q)[:5]
        want |= {(q, rank, i, -s) for rank, (s, i) in enumerate(others, 1)}
    assert {tuple(r) for r in nearest.largest_products(df, F.col("vec_id") % 50 == 0).collect()} == want


def test_language_model_prefers_seen_text_and_is_a_distribution(spark):
    seen = spark.createDataFrame([(1, "a b a b c"), (2, "a b c"), (3, None)], "doc_id long, text string")
    model = language_model.fit_language_model(seen)
    # all two-token continuations of 'a': the known words, the end, and one unknown word
    after = spark.createDataFrame([(i, f"a {w}".strip()) for i, w in enumerate(["a", "b", "c", "", "zz"])], "doc_id long, text string")
    score = {r["doc_id"]: r for r in language_model.score_texts(after, model).collect()}
    assert score[1]["score"] > score[4]["score"] and score[4]["n_known"] == 2
    assert all(r["score"] < 0 for r in score.values())


def test_training_order_is_a_permutation(docs, tmp_path):
    assert sorted(training_order.permute(np.arange(1000), 1000, 5).tolist()) == list(range(1000))
    placed = training_order.write_training_order(docs, str(tmp_path), tokens.default_tokenizer(), length=32).collect()
    assert sorted(r["slot"] for r in placed) == list(range(len(placed)))
    record = training_order.read_records(placed[3]["file"], placed[3]["record"], 1, 32)
    assert record.shape == (1, 32)


def test_licences_secrets_and_toxicity_on_small_rows(spark, docs):
    # the token is made up for this test
    made_up = "token = \"" + hashlib.sha1(b"made up").hexdigest() + "\""
    rows = [(900 + i, f"plain words here\nReleased under the MIT License.\n{made_up}{i}") for i in range(3)]
    more = docs.select("doc_id", "text").union(spark.createDataFrame(rows, "doc_id long, text string"))
    found = licenses.find_licenses(more, licenses.fit_licenses(more)).collect()
    assert {(r["doc_id"], r["paragraph"], r["family"]) for r in found} == {(900 + i, 1, "MIT") for i in range(3)}
    masked = secrets.mask_secrets(more)
    assert masked.count() == more.count()
    scored = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int")))
    assert scored.where("score between 0 and 1").count() == docs.count()


def test_wrapped_licence_notices_get_their_family(spark, docs):
    gpl = """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 3 of the License."""
    mit = """Permission is hereby granted, free of charge,
to any person obtaining a copy
of this software and associated
documentation files (the "Software"), to deal"""
    bsd = """ * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions
 * are met:"""
    rows = [(900, f"w1 w2 w3\n\n{gpl}\n\nw4 w5"), (901, mit), (902, f"w7 w8\n{bsd}\nw9"), (903, "Released under the MIT License\nw1 w2 w3")]
    more = docs.select("doc_id", "text").union(spark.createDataFrame(rows, "doc_id long, text string"))
    found = licenses.find_licenses(more, licenses.fit_licenses(more)).collect()
    assert sorted((r["doc_id"], r["paragraph"], r["family"]) for r in found) == [(900, 2, "GPL-3.0"), (901, 0, "MIT"), (902, 1, "BSD-3-Clause"), (903, 0, "MIT")]


def test_licence_model_learns_from_every_ordinary_paragraph(spark):
    # 25,000 different lines made up for this test, one of them twice, and a notice, which is not ordinary
    lines = [f"the w{i} of w{i + 1}" for i in range(25_000)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate([*lines, lines[0], "Released under the MIT License", None])], "doc_id long, text string")
    telling = np.arange(licenses.BUCKETS)
    assert licenses.ordinary_paragraphs(docs, telling).agg({"n": "sum"}).first()[0] == 25_000
    found = licenses.find_licenses(docs, licenses.fit_licenses(docs)).collect()
    assert [(r["doc_id"], r["family"]) for r in found] == [(25_001, "MIT")]


def test_judging_many_paragraphs_takes_little_memory_at_once():
    # made up for this test: 12 MB of ordinary lines around one notice
    lines = [b"the work of any person under these conditions"] * 270_000
    lines[1000] = b"Released under the MIT License"
    weights = np.zeros((licenses.BUCKETS, 2))
    model = licenses.LicenseModel(["MIT"], weights, np.array([0.0, -1.0]), 0.5)
    hashes, _ = licenses._ngrams(licenses.split_words(pa.array([b"MIT License"], pa.binary())))
    weights[hashes >> licenses._SHIFT, 1] = 3.0
    tracemalloc.start()
    chances = licenses.probabilities(lines, model)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert np.flatnonzero(chances[:, 1] > 0.5).tolist() == [1000]
    assert peak < 100e6


def test_every_credential_in_a_word_is_a_candidate_with_its_name(spark):
    # all values are made up for this test
    a, b = hashlib.sha1(b"made up a").hexdigest(), hashlib.sha1(b"made up b").hexdigest()
    padded = "bWFkZSB1cCBmb3IgdGVzdA=="
    rows = [
        (1, f'AWS_SECRET_ACCESS_KEY="{a}"'),
        (2, f'{{"commit":"{a}","client_secret_value":"{b}","token":"{padded}"}}'),
        (3, "api_key=0123456789abcdef0123"),
        (4, f"see {padded}.{padded} there"),
        (5, "no_value_here = 1"),
    ]
    found = secrets.find_candidates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    names = {(r["doc_id"], r["value"]): r["name"].strip() for r in found}
    assert names == {
        (1, a): 'aws_secret_access_key="',
        (2, a): '{"commit":"',
        (2, "client_secret_value"): f'{a}","',
        (2, b): 'client_secret_value":"',
        (2, padded): f'{b}","token":"',
        (3, "0123456789abcdef0123"): "api_key=",
        (4, f"{padded}.{padded}"): "see",
    }


def test_secrets_are_masked_whole_in_every_form(spark):
    # all values are made up for this test
    made_up = [hashlib.sha1(f"made up {i}".encode()).hexdigest() for i in range(90)]
    forms = ['AWS_SECRET_ACCESS_KEY="{}"', '{{"id":"some-plain-words-here","token":"{}"}}', "api_key={}"]
    rows = [(i, forms[i % 3].format(v) + " and other-plain-words-follow here") for i, v in enumerate(made_up)]
    masked = {r["doc_id"]: r["text"] for r in secrets.mask_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert masked == {i: text.replace(made_up[i], "<secret>") for i, text in rows}


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert jaccard.similar_groups(none).count() == 0
    assert packing.pack_pieces(packing.cut_pieces(none, tokens.default_tokenizer())).count() == 0
    assert secrets.find_secrets(none).count() == 0
    assert language_model.score_texts(none, language_model.fit_language_model(none)).count() == 0
    assert os.path.exists(tokens.default_tokenizer())
