"""Benchmark passages in documents, against a plain edit distance. All texts are made up."""

import random

import pytest

from tastekit.llm import decontamination

DRAW = random.Random(3)
WORDS = ["".join(DRAW.choices("abcdefghiklmnoprstuvw", k=DRAW.randrange(2, 9))) for _ in range(900)]


def prose(n):
    return " ".join(DRAW.choices(WORDS, k=n))


def found(spark, docs, items):
    rows = decontamination.find_passages(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    ).collect()
    return sorted((*(-1 if r[c] is None else r[c] for c in ("doc_id", "item_id")), r["start"], r["end"]) for r in rows)


def fewest_edits(item, text):
    """Edits between ``item`` and the passage of ``text`` closest to it."""
    row = [0] * (len(text) + 1)
    for i, c in enumerate(item, 1):
        new = [i]
        for j, d in enumerate(text, 1):
            new.append(min(row[j - 1] + (c != d), row[j] + 1, new[-1] + 1))
        row = new
    return min(row)


def test_short_items_are_found_within_their_budget_and_not_beyond(spark):
    items = [(i, prose(40)[:90]) for i in range(12)]
    docs = []
    for i, text in items:
        for edits in range(0, 14, 2):
            changed = list(text)
            for place in DRAW.sample(range(1, len(text) - 1), edits):
                changed[place] = "#"
            docs.append((len(docs), f"{prose(9)} {''.join(changed)} {prose(9)}"))
    want = {(d, i) for d, text in docs for i, item in items if fewest_edits(item, text) <= int(len(item) * decontamination.EDIT_SHARE)}
    assert len(want) == 12 * 4
    assert {row[:2] for row in found(spark, docs, items)} == want


def test_half_of_an_item_is_found(spark):
    item = prose(80)[:300]
    docs = [(i, f"{prose(5)} {item[since : since + 150]} {prose(5)}") for i, since in enumerate(range(0, 151, 10))]
    rows = found(spark, docs, [(1, item)])
    assert [r[0] for r in rows] == [d for d, _ in docs]
    whole = found(spark, [(1, f"before {item.upper()} after")], [(1, item)])
    assert whole == [(1, 1, 7, 307)]


def test_rows_without_an_id_and_other_odd_rows(spark):
    item = prose(12)
    docs = [(None, item), (2, None), (3, ""), (4, "short"), (5, item), (5, item)]
    assert [r[:2] for r in found(spark, docs, [(None, item), (7, None), (8, "tiny"), (9, "")])] == [(-1, -1), (5, -1), (5, -1)]
    assert found(spark, [], [(1, item)]) == found(spark, docs, []) == []


@pytest.mark.parametrize("mark", ["-", "ab"])
def test_long_runs_of_equal_characters(spark, mark):
    rule = mark * (120 // len(mark))
    item = f"{prose(10)} {rule} {prose(10)}"
    docs = [(1, mark * 40_000), (2, prose(50)), (3, f"{mark * 5000} {item}")]
    assert {r[0] for r in found(spark, docs, [(1, item)])} == {3}
    assert {r[0] for r in found(spark, docs, [(1, rule)])} == {1, 3}
