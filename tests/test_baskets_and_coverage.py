"""Product rules and questionnaire picks against plain versions, odd rows included."""

import os
from itertools import combinations

from tastekit.operators.baskets import basket_rules
from tastekit.operators.coverage import covering_items
from tastekit.plans import books


def greedy(known, slots):
    """The picks by their definition, from a dict of the users who know each item."""
    reached, picks = set(), []
    for slot in range(1, min(slots, len(known)) + 1):
        left = [i for i in known if i not in {p[1] for p in picks}]
        best = min(left, key=lambda i: (-len(known[i] - reached), -len(known[i]), i))
        picks.append((slot, best, len(known[best]), len(known[best] - reached)))
        reached |= known[best]
    return picks


def test_rules_equal_counts_over_all_sets(spark):
    baskets = {f"c{i}": {p for k, p in enumerate("abcde") if i % (k + 1) == 0} for i in range(100)} | {"c100": {"f"}, "c101": {"é"}}
    rows = [(c, p) for c, own in baskets.items() for p in own] * 2 + [(None, "a"), ("c7", None)]
    got = {(r["antecedent"], r["consequent"]): tuple(r)[2:] for r in basket_rules(spark.createDataFrame(rows, "customer string, product string")).collect()}

    def buyers(items):
        return sum(set(items) <= own for own in baskets.values())

    want = {}
    for size in range(2, 6):
        for items in combinations("abcde", size):
            for one in items:
                rest = [i for i in items if i != one]
                n = buyers(items)
                if n >= 5 and 100 * n >= 3 * len(baskets) and 2 * n >= buyers(rest):
                    confidence = n / buyers(rest)
                    want[",".join(rest), one] = (n, n / len(baskets), confidence, confidence / (buyers([one]) / len(baskets)))
    assert got.keys() == want.keys() and len(want) > 5
    assert all(abs(x - y) < 1e-9 for key in want for x, y in zip(got[key], want[key]))


def test_a_set_exactly_at_the_limit_gives_rules(spark):
    rows = [(i, "x") for i in range(700)] + [(i, p) for i in range(21) for p in ("a", "b")]
    found = basket_rules(spark.createDataFrame(rows, "customer long, product string"))
    assert found.where("antecedent = 'a' and consequent = 'b' and n_customers = 21").count() == 1
    assert basket_rules(spark.createDataFrame([], "customer long, product string")).count() == 0


def test_picks_with_ties_go_on_when_all_users_are_reached(spark):
    known = {"b": {1, 2, 3}, "a": {1, 2, 3}, "c": {4}, "d": {1, 4}, "e": {2}}
    rows = [(u, i) for i, users in known.items() for u in users] * 2 + [(None, "a"), (9, None)]
    df = spark.createDataFrame(rows, "user_id long, item string")
    assert [tuple(r) for r in covering_items(df, 11).orderBy("slot").collect()] == greedy(known, 11)
    assert covering_items(df.limit(0), 11).count() == 0


def test_questionnaire_books_equal_plain_picks_and_are_written_as_a_shortlist(spark, data_root, tmp_path):
    data_dir = os.path.join(data_root, "sf0.01")
    titles = {r["isbn"]: r["title"] for r in books.catalog(spark, data_dir).collect()}
    known = {}
    for r in books.book_ratings(spark, data_dir).where("rating > 0").collect():
        if r["isbn"] in titles:
            known.setdefault(r["isbn"], set()).add(r["user_id"])
    got = books.choose_questionnaire_books(spark, data_dir, str(tmp_path)).orderBy("slot").collect()
    assert [(r["slot"], r["isbn"], r["n_readers"], r["n_new_readers"]) for r in got] == greedy(known, 11)
    assert [r["value"] for r in spark.read.text(f"{tmp_path}/shortlist").collect()] == [f"{r['isbn']},{titles[r['isbn']]}" for r in got]
