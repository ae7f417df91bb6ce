"""Near copies among pages of one template. All texts are made up."""

import random


from tastekit.llm import jaccard


def pages(n, seed=4):
    """Pages that share 110 words and have 10 words of their own at one place, and a few lightly edited copies."""
    draw = random.Random(seed)
    template = [f"t{i}" for i in range(110)]
    own = [template[:50] + [f"p{page}x{i}" for i in range(10)] + template[50:] for page in range(n)]
    copies = [[*words[:-1], "edited"] for words in own[:: max(1, n // 9)]]
    return [" ".join(words) for words in own + copies]


def test_groups_of_template_pages_equal_brute_force(spark):
    texts = pages(120)
    sets = [{tuple(w[j : j + 4]) for j in range(len(w) - 3)} for w in map(str.split, texts)]
    group = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                group[a] = min(group[a], group[b])
    got = jaccard.similar_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 4, 85)
    assert {r["doc_id"]: r["component_id"] for r in got.collect()} == dict(enumerate(group))


def test_joined_rows_grow_with_the_pages_and_not_their_square(spark, monkeypatch):
    joined = []
    join = jaccard.shared_across_groups

    def counted(placed):
        rows = join(placed)
        joined.append(rows.count())
        return rows

    monkeypatch.setattr(jaccard, "shared_across_groups", counted)
    for n in (300, 1200):
        jaccard.similar_groups(spark.createDataFrame(list(enumerate(pages(n))), "doc_id long, text string"), 4, 85).count()
    assert joined[1] <= 5 * max(joined[0], n)
