"""Toxicity scores on labelled texts. All texts and the insults in them are made up."""

import random

from tastekit.llm import toxicity

DRAW = random.Random(5)
SYLLABLES = ["ba", "co", "di", "fe", "gu", "la", "mi", "no", "pe", "ru", "sa", "ti"]


def word():
    return "".join(DRAW.choices(SYLLABLES, k=DRAW.randrange(1, 5)))


def text(toxic):
    words = [word() for _ in range(60)]
    for _ in range(4 if toxic else 0):
        words[DRAW.randrange(60)] = DRAW.choice(["zorvik", "quexh" + word(), "zorvik###"])
    return " ".join(words)


def test_held_out_texts_are_told_apart(spark):
    rows = [(i, text(i % 4 == 0), int(i % 4 == 0)) for i in range(1200)]
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows[:900]], "doc_id long, toxic int")
    scores = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels)).collect()}
    held = [(scores[i], kind) for i, _, kind in rows[900:]]
    assert sum(s >= 0.5 for s, kind in held if kind) >= 0.9 * 75
    assert sum(s >= 0.5 for s, kind in held if not kind) <= 0.02 * 225


def test_a_word_with_many_endings_is_learned_by_its_beginning():
    found = toxicity.telling_words([text(True) for _ in range(200)], [text(False) for _ in range(600)])
    assert set(found[-2:]) == {"zorvik", "quexh"}


def test_null_empty_and_very_long_texts_have_scores(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "la " * 300_000), (None, "zorvik"), (2, "")], "doc_id long, text string")
    labelled = spark.createDataFrame([(i, text(i % 2 == 0)) for i in range(40)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 2 == 0)) for i in range(40)], "doc_id long, toxic int")
    scored = toxicity.score_toxicity(docs, toxicity.fit_toxicity(labelled, labels))
    assert scored.where("score between 0 and 1").count() == 5
