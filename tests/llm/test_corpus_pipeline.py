"""The stages from raw documents to packed sequences keep what is clean. All texts are made up."""

import hashlib
import random

import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")

DRAW = random.Random(8)
WORDS = ["".join(DRAW.choices("abcdefghiklmnoprstuvw", k=DRAW.randrange(2, 9))) for _ in range(900)]


def prose(n=60):
    return " ".join(DRAW.choices(WORDS, k=n))


def test_stages_go_by_rows_and_not_by_ids(spark, tmp_path):
    item, copied = prose(30), prose()
    secret = hashlib.sha1(b"made up").hexdigest()
    clean = [(7, prose()), (7, prose()), (None, prose()), (None, prose()), (8, ""), (9, None)]
    rows = [*clean, (7, f"{prose(9)} {item}"), (None, f"{item} {prose(9)}"), (20, copied), (None, copied), (21, f"{copied} more"), clean[0]]
    secrets = [(None if i % 2 else 7, f'{prose(20)} token = "{hashlib.sha1(bytes([i])).hexdigest()}" {prose(20)}') for i in range(30)]
    secrets.append((None, f'{prose(20)} api_key = "{secret}" {prose(20)}'))
    docs = spark.createDataFrame([(i, t, 5) for i, t in rows + secrets], "doc_id long, text string, n_chars long")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = corpus_pipeline.drop_near_copies(spark, docs, str(tmp_path))
    assert kept.count() == docs.count() - 3
    kept = corpus_pipeline.drop_benchmark_copies(spark, kept, str(tmp_path))
    assert kept.count() == docs.count() - 5
    masked = corpus_pipeline.mask_secrets(spark, kept, str(tmp_path))
    assert masked.columns == docs.columns
    found = masked.collect()
    key = lambda r: (r[0] is None, r[0] or 0, r[1] or "")
    assert sorted([(r["doc_id"], r["text"]) for r in found if "<secret>" not in (r["text"] or "") and copied not in (r["text"] or "")], key=key) == sorted(clean, key=key)
    assert sum("<secret>" in (r["text"] or "") for r in found) == 31
    assert not any(secret in (r["text"] or "") for r in found)
