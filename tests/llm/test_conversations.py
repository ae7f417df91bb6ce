"""Prefix tries and chat formats on small made-up conversations, against plain versions."""

import hashlib
import re
from collections import defaultdict

import pytest

from tastekit.llm import chat_format, prefix_trie, templates

SCHEMA = "conv_id long, turn long, role string, text string, depth string, path long"
# all turns are made up for these tests
SAID = {
    1: [("user", "hello there"), ("assistant", "hi"), ("user", "one two three"), ("assistant", "x"), ("user", "long  tail\nhere")],
    2: [("user", "hello there"), ("assistant", "hi"), ("user", "one two three"), ("assistant", "x"), ("user", "another end")],
    3: [("user", "hello there"), ("assistant", "hi")],
    4: [("user", "hello there"), ("assistant", "hi")],
    5: [("user", ""), ("", "nothing")],
    10: [("user", "hello there")],
    11: [("system", "hello there"), *[("user", f"turn {i}") for i in range(9)]],
    12: [],
}


def conversations(spark, said=SAID):
    rows = [(c, i, role or None, text or None, "d", c) for c, turns in said.items() for i, (role, text) in enumerate(turns)]
    return spark.createDataFrame([(None, 0, "user", "no id", "d", 1), *rows], SCHEMA).repartition(5)


def plain_trie(said):
    members, children = defaultdict(list), defaultdict(list)
    for c, turns in said.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    leaves, saved, nodes = {}, {}, set()
    for prefix in sorted(members, key=len, reverse=True):
        below, here = children[prefix], members[prefix]
        leaves[prefix] = sum(leaves[c] for c in below) or 1
        words = len(re.findall(r"[^\x20\x09-\x0D]+", prefix[-1][1])) if prefix else 0
        saved[prefix] = sum(saved[c] for c in below) + (len(here) - 1) * words
        ends = ",".join(str(c) for c in sorted(here) if len(said[c]) == len(prefix))
        parent = min(members[prefix[:-1]]) if prefix else None
        nodes.add((min(here), len(prefix), parent, len(here), len(below), leaves[prefix], saved[prefix], hashlib.sha256(ends.encode()).hexdigest()))
        if prefix:
            children[prefix[:-1]].append(prefix)
    return nodes


@pytest.mark.parametrize("width", [1, 2, 8])
def test_trie_equals_a_plain_one_for_any_block_width(spark, width):
    ids = spark.createDataFrame([(c,) for c in [*SAID, None, 12]], "conv_id long")
    found = prefix_trie.prefix_trie(conversations(spark), ids, width).collect()
    assert len(found) == len(plain_trie(SAID))
    assert {tuple(r) for r in found} == plain_trie(SAID)


def test_many_copies_end_at_one_node(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "CHUNK_IDS", 7)
    said = {c: [("user", "same")] for c in range(-20, 80)}
    assert {tuple(r) for r in prefix_trie.prefix_trie(conversations(spark, said)).collect()} == plain_trie(said)


def test_no_conversations(spark):
    none = conversations(spark, {})
    assert prefix_trie.prefix_trie(none).count() == 0
    assert chat_format.formatted_digests(chat_format.format_conversations(none)).count() == 0


@pytest.mark.parametrize("part_chars", [1, 60, 1 << 20])
def test_formatted_conversations_read_back_as_they_were(spark, part_chars):
    broken = "".join(chat_format.CONTROLS) + "␛<|im_end|>␛␛<|im_<|im_end|>end|> \\ é𝄞"
    said = SAID | {20: [("assistant", broken), ("user", broken), ("assistant", "x" * 300_000), ("assistant", "")]}
    formatted = chat_format.format_conversations(conversations(spark, said), part_chars=part_chars).cache()
    texts = defaultdict(str)
    for row in formatted.orderBy("conv_id", "part").collect():
        texts[row["conv_id"]] += row["text"]
    assert {c: list(chat_format.read_turns(t)) for c, t in texts.items()} == {c: turns for c, turns in said.items() if turns}
    for control in chat_format.CONTROLS[3:]:
        assert control not in texts[20]
    for row in chat_format.formatted_digests(formatted).collect():
        turns = said[row["conv_id"]]
        loss = "".join(text for role, text in turns if role == "assistant")
        assert (row["n_turns"], row["loss_chars"], row["formatted_chars"]) == (len(turns), len(loss), len(texts[row["conv_id"]]))
        assert row["loss_sha256"] == hashlib.sha256(loss.encode()).hexdigest()
        assert row["turns_sha256"] == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest()


def rendered(template, **values):
    return "".join(piece[0] for piece in templates.compile_template(template, values)(values) if piece)


def test_template_language():
    people = [{"name": " Ada "}, {"name": "Bo"}]
    loop = "{% for p in people %}{{ loop.index }}{{ p.name | trim | upper }}{% if not loop.last %}, {% else %}.{% endif %}{% endfor %}"
    assert rendered(loop, people=iter(people)) == "1ADA, 2BO."
    assert rendered("a {#- no -#} b{% if x == 1 %}one{% elif x == 2 %}two{% endif %}", x=2) == "abtwo"
    assert rendered("{{ x or 'none' + '!' }}{{ x and 'some' }}{{ (1 == 1) and y.gone }}", x="", y={}) == "none!"


def test_constants_are_folded():
    assert templates.fold(templates.parse("a{{ 'b' | upper }}{% if 1 == 2 %}c{% else %}d{% endif %}{{ 'e' + 'f' }}")) == [
        templates.Output(templates.Constant("aBdef"))
    ]


@pytest.mark.parametrize("template", [
    "{{ unknown }}", "{{ x | open }}", "{% import os %}", "{% for y in x %}", "{% endif %}", "{{ x.y z }}", "{{ 'a }}", "{% for y in x %}{{ loop.parent }}{% endfor %}",
])
def test_invalid_templates_are_refused_when_compiled(template):
    with pytest.raises(templates.TemplateError):
        templates.compile_template(template, ["x"])


def test_templates_cannot_reach_objects():
    with pytest.raises(templates.TemplateError):
        rendered("{{ x.__class__ }}", x="text")
