"""Conversations as training text: one template for all, with the learned passages marked.

Texts of users can hold the very strings that mark turns. The ``escape`` filter
breaks them up with a rare character, so that a text can never end its own turn
or open another, and reading the result back gives the original text.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import groupby

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastekit.llm.templates import FILTERS, compile_template

START, TEXT, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
# strings that chat formats in common use give a meaning
CONTROLS = (START, TEXT, END, "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
BREAK = "␛"
TEMPLATE = f"""
{{%- for message in messages -%}}
{START}{{{{ message.role | escape }}}}{TEXT}
{{%- if message.role == 'assistant' -%}}
{{% generation %}}{{{{ message.text | escape }}}}{{% endgeneration %}}
{{%- else -%}}
{{{{ message.text | escape }}}}
{{%- endif -%}}
{END}{{{{ '\n' }}}}
{{%- endfor -%}}
"""
PART_CHARS = 1 << 20

_CONTROL = re.compile("|".join(f"{re.escape(c[0])}(?={re.escape(c[1:])})" for c in CONTROLS))
_BROKEN = re.compile(f"{BREAK}({BREAK}?)")


def escape(text: str) -> str:
    """The text with every control string broken up after its first character."""
    return _CONTROL.sub(lambda found: found[0] + BREAK, text.replace(BREAK, BREAK * 2))


def unescape(text: str) -> str:
    """The text that :func:`escape` was given."""
    return _BROKEN.sub(r"\1", text) if BREAK in text else text


def _parts(pieces: Iterator, part_chars: int) -> Iterator[tuple[str, list[dict]]]:
    """Pieces joined to texts of at least ``part_chars`` that end with a whole turn, and the learned ranges of each."""
    texts, ranges, at = [], [], 0
    for piece in pieces:
        if piece:
            text, learned = piece
            if learned and text:
                ranges.append({"start": at, "end": at + len(text)})
            texts.append(text)
            at += len(text)
        elif at >= part_chars:
            yield "".join(texts), ranges
            texts, ranges, at = [], [], 0
    if at:
        yield "".join(texts), ranges


def format_conversations(conversations: DataFrame, template: str = TEMPLATE, part_chars: int = PART_CHARS) -> DataFrame:
    """Each conversation of ``(conv_id, turn, role, text)`` as formatted text.

    Turns go by ``turn``, null first, and equal numbers by role and text. A
    null role or text counts as empty, and repeated rows are turns of their
    own. Rows without a ``conv_id`` belong to no conversation and are left
    out. Without rows there is no result. Other columns are ignored.

    Returns ``conv_id``, ``part``, ``text`` and ``learned``, the ranges of
    characters that a model shall learn to write. A conversation longer than
    ``part_chars`` has several parts, cut between turns, so a task never holds
    a long one as a whole. The parts of a conversation follow each other.
    """

    def write(batches):
        render = compile_template(template, filters=FILTERS | {"escape": escape})
        rows = (row for pdf in batches for row in zip(pdf["conv_id"], pdf["role"], pdf["text"]))
        done, size = [], 0
        for conv_id, turns in groupby(rows, key=lambda row: row[0]):
            messages = ({"role": role, "text": text} for _, role, text in turns)
            for part, (text, learned) in enumerate(_parts(render({"messages": messages}), part_chars)):
                done.append((conv_id, part, text, learned))
                size += len(text)
                if size >= part_chars:
                    yield pd.DataFrame(done, columns=["conv_id", "part", "text", "learned"])
                    done, size = [], 0
        if done:
            yield pd.DataFrame(done, columns=["conv_id", "part", "text", "learned"])

    turns = conversations.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long"), "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "text")
    return ordered.select("conv_id", "role", "text").mapInPandas(
        write, "conv_id long, part int, text string, learned array<struct<start: int, end: int>>"
    )


def read_turns(text: str) -> Iterator[tuple[str, str]]:
    """Role and text of each turn in a text of the default template."""
    for turn in text.split(START)[1:]:
        role, _, rest = turn.partition(TEXT)
        if not rest.endswith(END + "\n"):
            raise ValueError("a turn has no end")
        yield unescape(role), unescape(rest[: -len(END) - 1])


def formatted_digests(formatted: DataFrame) -> DataFrame:
    """Digests of what can be read back from formatted conversations, one row for each.

    The parts of a conversation must follow each other, as
    :func:`format_conversations` returns them. ``turns_sha256`` is over role
    and text of each turn, a line break after each. ``loss_chars`` and
    ``loss_sha256`` are over the learned passages in their original form.
    """
    columns = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def read(batches):
        rows = (row for pdf in batches for row in zip(pdf["conv_id"], pdf["text"], pdf["learned"]))
        done = []
        for conv_id, parts in groupby(rows, key=lambda row: row[0]):
            turns, loss = hashlib.sha256(), hashlib.sha256()
            n_turns = loss_chars = chars = 0
            for _, text, learned in parts:
                chars += len(text)
                for role, said in read_turns(text):
                    turns.update(f"{role}\n{said}\n".encode())
                    n_turns += 1
                for passage in learned:
                    said = unescape(text[passage["start"] : passage["end"]])
                    loss.update(said.encode())
                    loss_chars += len(said)
            done.append((conv_id, n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), chars))
            if len(done) == 10_000:
                yield pd.DataFrame(done, columns=columns)
                done = []
        yield pd.DataFrame(done, columns=columns)

    return formatted.select("conv_id", "text", "learned").mapInPandas(
        read, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )
