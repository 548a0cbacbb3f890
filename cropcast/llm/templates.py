"""A small template language for chat formats, compiled to Python closures.

``{{ expression }}`` writes a value, ``{% for x in xs %}`` to ``{% endfor %}``
repeats, ``{% if e %}``, ``{% else %}`` and ``{% endif %}`` choose, and
``{% generation %}`` to ``{% endgeneration %}`` marks text that a model is to
learn to write. Expressions have strings, numbers, names, items (``turn.role``),
``==``, ``!=``, ``+``, ``and``, ``or``, ``not``, parentheses and filters
(``text | escape``). A template reaches only the values and filters it is
given: there are no calls, and items are looked up in dicts alone.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

TAG = re.compile(r"(\{\{.*?\}\}|\{%.*?%\})", re.S)
PART = re.compile(r"""\s*(?:("(?:[^"\\]|\\.)*"|'(?:[^'\\]|\\.)*')|(\d+)|([A-Za-z_]\w*)|(==|!=|[+|().]))""")
ESCAPES = {"n": "\n", "t": "\t"}

#: What a template writes: a text, and whether a model is to learn it.
Written = tuple[str, bool]
Filters = dict[str, Callable[[str], str]]


class TemplateError(ValueError):
    """A template that can't be read, or that asks for something it isn't given."""


@dataclass(frozen=True)
class Constant:
    value: object


@dataclass(frozen=True)
class Name:
    name: str


@dataclass(frozen=True)
class Item:
    of: object
    key: str


@dataclass(frozen=True)
class Apply:
    """An operator or a filter on its operands."""

    name: str
    operands: tuple


@dataclass(frozen=True)
class Write:
    value: object


@dataclass(frozen=True)
class For:
    name: str
    over: object
    body: tuple


@dataclass(frozen=True)
class If:
    condition: object
    then: tuple
    otherwise: tuple


@dataclass(frozen=True)
class Generation:
    body: tuple


OPERATORS = {
    "==": lambda a, b: a == b,
    "!=": lambda a, b: a != b,
    "+": lambda a, b: a + b,
    "not": lambda a: not a,
}


class _Expression:
    """Reads one expression, the loosest operators first."""

    def __init__(self, source: str):
        self.source, self.parts, at = source, [], 0
        while source[at:].strip():
            if not (found := PART.match(source, at)):
                raise TemplateError(f"can't read {source[at:].strip()!r}")
            self.parts.append(found.groups())
            at = found.end()

    def read(self):
        tree = self.either()
        if self.parts:
            raise TemplateError(f"too much in {self.source.strip()!r}")
        return tree

    def took(self, *words: str) -> str | None:
        if self.parts and (self.parts[0][2] or self.parts[0][3]) in words:
            part = self.parts.pop(0)
            return part[2] or part[3]
        return None

    def left_to_right(self, tighter, *words: str):
        tree = tighter()
        while word := self.took(*words):
            tree = Apply(word, (tree, tighter()))
        return tree

    def either(self):
        return self.left_to_right(self.both, "or")

    def both(self):
        return self.left_to_right(self.negated, "and")

    def negated(self):
        return Apply("not", (self.negated(),)) if self.took("not") else self.compared()

    def compared(self):
        return self.left_to_right(self.added, "==", "!=")

    def added(self):
        return self.left_to_right(self.filtered, "+")

    def filtered(self):
        tree = self.item()
        while self.took("|"):
            tree = Apply("|" + self.name(), (tree,))
        return tree

    def name(self) -> str:
        if not self.parts or not self.parts[0][2]:
            raise TemplateError(f"a name is missing in {self.source.strip()!r}")
        return self.parts.pop(0)[2]

    def item(self):
        if self.took("("):
            tree = self.either()
            if not self.took(")"):
                raise TemplateError(f"a ) is missing in {self.source.strip()!r}")
        elif self.parts and self.parts[0][0]:
            text = self.parts.pop(0)[0][1:-1]
            tree = Constant(re.sub(r"\\(.)", lambda m: ESCAPES.get(m[1], m[1]), text))
        elif self.parts and self.parts[0][1]:
            tree = Constant(int(self.parts.pop(0)[1]))
        else:
            tree = Name(self.name())
        while self.took("."):
            tree = Item(tree, self.name())
        return tree


def parse(source: str) -> tuple:
    """A template's syntax tree."""
    parts = [p for p in TAG.split(source) if p]

    def block(*ends: str) -> tuple[tuple, str]:
        body = []
        while parts:
            part = parts.pop(0)
            if part.startswith("{{"):
                body.append(Write(_Expression(part[2:-2]).read()))
            elif not part.startswith("{%"):
                body.append(Write(Constant(part)))
            else:
                word, _, rest = part[2:-2].strip().partition(" ")
                if word in ends:
                    return tuple(body), word
                body.append(statement(word, rest))
        if ends:
            raise TemplateError(f"{ends[-1]} is missing")
        return tuple(body), ""

    def statement(word: str, rest: str):
        if word == "for" and (found := re.fullmatch(r"\s*([A-Za-z_]\w*)\s+in\s+(.+)", rest, re.S)):
            return For(found[1], _Expression(found[2]).read(), block("endfor")[0])
        if word == "if":
            condition = _Expression(rest).read()
            then, end = block("else", "endif")
            return If(condition, then, block("endif")[0] if end == "else" else ())
        if word == "generation":
            return Generation(block("endgeneration")[0])
        raise TemplateError(f"unknown statement {word} {rest}".strip())

    return block()[0]


def fold(node, filters: Filters):
    """Work out what is known before any values are."""
    again = lambda x: fold(x, filters)
    if isinstance(node, tuple):
        body = []
        for part in map(again, node):
            if isinstance(part, tuple):
                body.extend(part)
            elif body and all(isinstance(x, Write) and isinstance(x.value, Constant) for x in (body[-1], part)):
                body[-1] = Write(Constant(str(body[-1].value.value) + str(part.value.value)))
            else:
                body.append(part)
        return tuple(body)
    if isinstance(node, Apply):
        folded = Apply(node.name, tuple(map(again, node.operands)))
        known = all(isinstance(x, Constant) for x in folded.operands)
        return Constant(_value(folded, filters)({})) if known else folded
    if isinstance(node, Item):
        return Item(again(node.of), node.key)
    if isinstance(node, Write):
        return Write(again(node.value))
    if isinstance(node, For):
        return For(node.name, again(node.over), again(node.body))
    if isinstance(node, Generation):
        return Generation(again(node.body))
    if isinstance(node, If):
        condition, then, otherwise = map(again, (node.condition, node.then, node.otherwise))
        if isinstance(condition, Constant):
            return then if condition.value else otherwise
        return If(condition, then, otherwise)
    return node


def _value(node, filters: Filters) -> Callable[[dict], object]:
    """A closure that works out an expression from named values."""
    if isinstance(node, Constant):
        return lambda values: node.value
    if isinstance(node, Name):
        def named(values):
            if node.name not in values:
                raise TemplateError(f"no value {node.name}")
            return values[node.name]
        return named
    if isinstance(node, Item):
        of = _value(node.of, filters)

        def item(values):
            held = of(values)
            if not isinstance(held, dict) or node.key not in held:
                raise TemplateError(f"no item {node.key}")
            return held[node.key]
        return item
    operands = [_value(x, filters) for x in node.operands]
    if node.name in ("and", "or"):
        left, right = operands
        return (lambda v: left(v) and right(v)) if node.name == "and" else (lambda v: left(v) or right(v))
    if node.name.startswith("|") and node.name[1:] not in filters:
        raise TemplateError(f"no filter {node.name[1:]}")
    apply = filters[node.name[1:]] if node.name.startswith("|") else OPERATORS[node.name]
    return lambda values: apply(*(x(values) for x in operands))


def _writer(node, filters: Filters, learned: bool = False) -> Callable[[dict], Iterator[Written]]:
    """A closure that writes a part of the template piece by piece."""
    if isinstance(node, tuple):
        parts = [_writer(x, filters, learned) for x in node]

        def each(values):
            for part in parts:
                yield from part(values)
        return each
    if isinstance(node, Write):
        value = _value(node.value, filters)

        def write(values):
            yield str(value(values)), learned
        return write
    if isinstance(node, For):
        over, body = _value(node.over, filters), _writer(node.body, filters, learned)

        def repeat(values):
            for value in over(values):
                yield from body({**values, node.name: value})
        return repeat
    if isinstance(node, If):
        condition = _value(node.condition, filters)
        then, otherwise = (_writer(x, filters, learned) for x in (node.then, node.otherwise))
        return lambda values: (then if condition(values) else otherwise)(values)
    return _writer(node.body, filters, True)


def compile_template(source: str, filters: Filters | None = None) -> Callable[..., Iterator[Written]]:
    """A function of named values that writes the template piece by piece.

    Pieces come as a loop goes on, so a template can format more than fits in memory.
    """
    write = _writer(fold(parse(source), filters or {}), filters or {})
    return lambda **values: write(values)
