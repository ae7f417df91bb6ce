"""A small template language for chat formats, compiled to Python closures.

Supported are ``{{ value }}``, ``{% for x in y %}``, ``{% if %}`` with ``elif``
and ``else``, ``{% generation %}`` around text that a model shall learn to
write, and ``{# comments #}``. A ``-`` inside a tag strips the white space
beside it. Values are texts, whole numbers, fields of messages, ``==``,
``!=``, ``and``, ``or``, ``not``, ``+`` and filters. A template can't reach
anything else: names and filters are checked when it is compiled, and fields
are looked up in the given mappings only.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from typing import NamedTuple

TAG = re.compile(r"\s*\{([{%#])-(.*?)(?:-[}%#]\}\s*|[}%#]\})|\{([{%#])(.*?)(?:-[}%#]\}\s*|[}%#]\})", re.DOTALL)
TOKEN = re.compile(r"""\s*(?:('[^']*'|"[^"]*")|(\d+)|([A-Za-z_]\w*)|(==|!=|[|+.()]))""")
KEYWORDS = {"and", "or", "not", "in", "true", "false", "none"}
LOOP_FIELDS = ("first", "last", "index")
FILTERS: dict[str, Callable] = {"trim": str.strip, "upper": str.upper, "lower": str.lower, "length": len}


class TemplateError(ValueError):
    """The template is not valid, or names something that it may not use."""


class Constant(NamedTuple):
    value: object


class Name(NamedTuple):
    name: str


class Field(NamedTuple):
    of: object
    key: str


class Apply(NamedTuple):
    """A function of one or two values: an operator or a filter."""

    function: Callable
    values: tuple


class Choose(NamedTuple):
    """``and`` or ``or``: the second value counts only if the first is true, or false."""

    if_true: bool
    first: object
    second: object


class Output(NamedTuple):
    value: object


class If(NamedTuple):
    condition: object
    body: list
    otherwise: list


class For(NamedTuple):
    name: str
    source: object
    body: list


class Generation(NamedTuple):
    body: list


class _Values:
    """Parses the value inside a tag."""

    def __init__(self, text: str, filters: Mapping[str, Callable]):
        self.tokens, at, end = [], 0, len(text.rstrip())
        self.filters = filters
        while at < end:
            found = TOKEN.match(text, at)
            if not found:
                raise TemplateError(f"can't read {text[at:end]!r}")
            self.tokens.append((found.lastindex, found[found.lastindex]))
            at = found.end()
        self.tokens.append((0, ""))
        self.at = 0

    def take(self, *wanted: str) -> str | None:
        kind, text = self.tokens[self.at]
        if kind in (3, 4) and text in wanted:
            self.at += 1
            return text
        return None

    def name(self) -> str:
        kind, text = self.tokens[self.at]
        if kind != 3 or text in KEYWORDS:
            raise TemplateError(f"expected a name, not {text!r}")
        self.at += 1
        return text

    def end(self) -> None:
        if self.at < len(self.tokens) - 1:
            raise TemplateError(f"unexpected {self.tokens[self.at][1]!r}")

    def whole(self):
        value = self.either()
        self.end()
        return value

    def either(self):
        value = self.both()
        while self.take("or"):
            value = Choose(False, value, self.both())
        return value

    def both(self):
        value = self.negated()
        while self.take("and"):
            value = Choose(True, value, self.negated())
        return value

    def negated(self):
        if self.take("not"):
            return Apply(lambda x: not x, (self.negated(),))
        value = self.joined()
        sign = self.take("==", "!=")
        if sign:
            return Apply((lambda a, b: a == b) if sign == "==" else (lambda a, b: a != b), (value, self.joined()))
        return value

    def joined(self):
        value = self.filtered()
        while self.take("+"):
            value = Apply(lambda a, b: a + b, (value, self.filtered()))
        return value

    def filtered(self):
        value = self.single()
        while mark := self.take("|", "."):
            name = self.name()
            if mark == ".":
                value = Field(value, name)
            elif name in self.filters:
                value = Apply(self.filters[name], (value,))
            else:
                raise TemplateError(f"no filter {name!r}")
        return value

    def single(self):
        kind, text = self.tokens[self.at]
        if self.take("("):
            value = self.either()
            if not self.take(")"):
                raise TemplateError("missing )")
            return value
        if word := self.take("true", "false", "none"):
            return Constant({"true": True, "false": False, "none": None}[word])
        if kind in (1, 2):
            self.at += 1
            return Constant(text[1:-1] if kind == 1 else int(text))
        return Name(self.name())


def parse(template: str, filters: Mapping[str, Callable] = FILTERS) -> list:
    """The syntax tree of a template: a list of outputs, conditions, loops and generation blocks."""
    pieces, at = [], 0
    for found in TAG.finditer(template):
        pieces += [("", template[at : found.start()]), (found[1] or found[3], found[2] if found[1] else found[4])]
        at = found.end()
    pieces.append(("", template[at:]))
    pieces.reverse()

    def body(*ends: str) -> tuple[list, str, str]:
        """Nodes up to one of the tags ``ends``, that tag's word and the rest of it."""
        nodes: list = []
        while pieces:
            kind, text = pieces.pop()
            if not kind:
                nodes += [Output(Constant(text))] if text else []
            elif kind == "{":
                nodes.append(Output(_Values(text, filters).whole()))
            elif kind == "%":
                word, _, rest = text.strip().partition(" ")
                if word in ends:
                    return nodes, word, rest
                nodes.append(block(word, rest))
        if ends:
            raise TemplateError(f"missing {ends[-1]}")
        return nodes, "", ""

    def block(word: str, rest: str):
        if word == "generation":
            return Generation(body("endgeneration")[0])
        if word == "if":
            return condition(rest)
        if word == "for":
            values = _Values(rest, filters)
            name = values.name()
            if not values.take("in"):
                raise TemplateError("a loop needs 'in'")
            return For(name, values.whole(), body("endfor")[0])
        raise TemplateError(f"unexpected tag {word!r}")

    def condition(rest: str) -> If:
        value = _Values(rest, filters).whole()
        then, word, rest = body("elif", "else", "endif")
        if word == "elif":
            return If(value, then, [condition(rest)])
        return If(value, then, body("endif")[0] if word == "else" else [])

    return body()[0]


def fold(node):
    """The node with all that is known beforehand worked out: constant values, choices and neighbouring texts."""
    if isinstance(node, list):
        nodes: list = []
        for part in node:
            part = fold(part)
            for new in part if isinstance(part, list) else [part]:
                last = nodes[-1] if nodes else None
                if isinstance(new, Output) and isinstance(last, Output) and isinstance(new.value, Constant) and isinstance(last.value, Constant):
                    nodes[-1] = Output(Constant(_text(last.value.value) + _text(new.value.value)))
                else:
                    nodes.append(new)
        return nodes
    if isinstance(node, Apply):
        values = tuple(fold(v) for v in node.values)
        known = all(isinstance(v, Constant) for v in values)
        return Constant(node.function(*[v.value for v in values])) if known else Apply(node.function, values)
    if isinstance(node, Choose):
        first, second = fold(node.first), fold(node.second)
        if isinstance(first, Constant):
            return second if bool(first.value) == node.if_true else first
        return Choose(node.if_true, first, second)
    if isinstance(node, Field):
        return Field(fold(node.of), node.key)
    if isinstance(node, Output):
        return Output(fold(node.value))
    if isinstance(node, If):
        condition = fold(node.condition)
        if isinstance(condition, Constant):
            return fold(node.body if condition.value else node.otherwise)
        return If(condition, fold(node.body), fold(node.otherwise))
    if isinstance(node, For):
        return For(node.name, fold(node.source), fold(node.body))
    return Generation(fold(node.body)) if isinstance(node, Generation) else node


def _text(value: object) -> str:
    return "" if value is None else str(value)


def _value(node, names: frozenset[str]) -> Callable[[dict], object]:
    if isinstance(node, Constant):
        return lambda scope, known=node.value: known
    if isinstance(node, Name):
        if node.name not in names:
            raise TemplateError(f"unknown name {node.name!r}")
        return lambda scope, name=node.name: scope[name]
    if isinstance(node, Field):
        if node.of == Name("loop") and node.key not in LOOP_FIELDS:
            raise TemplateError(f"unknown field loop.{node.key}")
        of = _value(node.of, names)

        def field(scope: dict, key: str = node.key):
            held = of(scope)
            if not isinstance(held, Mapping):
                raise TemplateError(f"{key!r} is not a field of a mapping")
            return held.get(key)

        return field
    if isinstance(node, Choose):
        first, second = _value(node.first, names), _value(node.second, names)
        return lambda scope, if_true=node.if_true: second(scope) if bool(held := first(scope)) == if_true else held
    values = [_value(v, names) for v in node.values]
    return lambda scope, function=node.function: function(*[v(scope) for v in values])


def _with_last(items: Iterable) -> Iterator[tuple[object, bool]]:
    """Each item, and whether it is the last; reads one item ahead."""
    items = iter(items)
    for held in items:
        for following in items:
            yield held, False
            held = following
        yield held, True


def _writer(nodes: list, names: frozenset[str], learned: bool, outer: bool) -> Callable[[dict], Iterator]:
    """A closure that writes ``(text, learned)`` pairs, and None after each turn of an outer loop."""
    steps = [_step(node, names, learned, outer) for node in nodes]

    def write(scope: dict) -> Iterator:
        for step in steps:
            yield from step(scope)

    return write


def _step(node, names: frozenset[str], learned: bool, outer: bool) -> Callable[[dict], Iterator]:
    if isinstance(node, Output):
        value = _value(node.value, names)
        return lambda scope: iter([(_text(value(scope)), learned)])
    if isinstance(node, Generation):
        return _writer(node.body, names, True, False)
    if isinstance(node, If):
        condition = _value(node.condition, names)
        then, otherwise = (_writer(b, names, learned, outer) for b in (node.body, node.otherwise))
        return lambda scope: then(scope) if condition(scope) else otherwise(scope)
    source, body = _value(node.source, names), _writer(node.body, names | {node.name, "loop"}, learned, False)

    def repeat(scope: dict) -> Iterator:
        for i, (item, last) in enumerate(_with_last(source(scope))):
            yield from body(scope | {node.name: item, "loop": {"first": not i, "last": last, "index": i + 1}})
            if outer:
                yield None

    return repeat


def compile_template(template: str, names: Iterable[str] = ("messages",), filters: Mapping[str, Callable] = FILTERS) -> Callable[[dict], Iterator]:
    """A function from the values of ``names`` to the pieces of the finished text.

    A piece is ``(text, learned)``, where ``learned`` marks text of a
    generation block, or None where an outer loop has finished a turn. Loops
    read their source once and in order, so it may be an iterator.
    """
    return _writer(fold(parse(template, filters)), frozenset(names), False, True)
