"""A small template language for chats, compiled to Python closures.

Templates hold text, ``{{ expression }}``, and the blocks ``for x in ...``, ``if`` with
``elif`` and ``else``, and ``generation``, each closed by ``{% end... %}``. Expressions know
strings, numbers, names, fields (``m.role`` or ``m['role']``), comparisons, ``and``, ``or``,
``not``, ``+`` and filters (``m.text | escape``). There are no calls, and fields are looked up in
mappings only, so that a template can't reach the program around it.

Rendering returns the text and the spans, in characters, that stand in
``generation`` blocks: what a model is to learn to write.
"""

from __future__ import annotations

import ast
import operator
import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from typing import Any

TAG = re.compile(r"(\{\{.*?\}\}|\{%.*?%\})", re.DOTALL)
COMPARISONS = {
    ast.Eq: operator.eq,
    ast.NotEq: operator.ne,
    ast.Lt: operator.lt,
    ast.Gt: operator.gt,
    ast.In: lambda a, b: a in b,
}

Scope = dict[str, Any]
Expression = Callable[[Scope], Any]


class TemplateError(ValueError):
    """The template isn't part of the language, or asks for a field that isn't there."""


@dataclass
class Node:
    """``kind`` is text, output, for, if or generation; ``value`` its text or expression."""

    kind: str
    value: Any = None
    body: list[Node] = field(default_factory=list)
    name: str = ""
    otherwise: list[Node] = field(default_factory=list)


@dataclass
class Output:
    parts: list[str] = field(default_factory=list)
    length: int = 0
    spans: list[tuple[int, int]] = field(default_factory=list)

    def add(self, text: str) -> None:
        self.parts.append(text)
        self.length += len(text)


def parse(source: str) -> list[Node]:
    """The template's syntax tree."""
    pieces = [p for p in TAG.split(source) if p]
    nodes, end = _block(pieces, 0)
    if end < len(pieces):
        raise TemplateError(f"unexpected {pieces[end]}")
    return nodes


def _tag(piece: str) -> list[str]:
    """Name and argument of a block tag; nothing for other pieces."""
    return [*piece[2:-2].split(None, 1), "", ""][:2] if piece.startswith("{%") else []


def _block(pieces: list[str], at: int) -> tuple[list[Node], int]:
    """Nodes from ``at`` on, and where the tag stands that closes or continues the block."""
    nodes = []
    while at < len(pieces):
        piece, tag = pieces[at], _tag(pieces[at])
        if not tag:
            kind, value = ("output", _tree(piece[2:-2])) if piece.startswith("{{") else ("text", piece)
            nodes.append(Node(kind, value))
        elif tag[0] == "for" and (m := re.fullmatch(r"(\w+)\s+in\s+(.+?)\s*", tag[1], re.DOTALL)):
            body, at = _block(pieces, at + 1)
            nodes.append(Node("for", _tree(m[2]), body, name=m[1]))
            _expect(pieces, at, "endfor")
        elif tag[0] == "generation":
            body, at = _block(pieces, at + 1)
            nodes.append(Node("generation", body=body))
            _expect(pieces, at, "endgeneration")
        elif tag[0] == "if":
            node, at = _condition(pieces, at)
            nodes.append(node)
        elif tag[0] in ("endfor", "endif", "endgeneration", "else", "elif"):
            break
        else:
            raise TemplateError(f"unknown tag {piece}")
        at += 1
    return nodes, at


def _condition(pieces: list[str], at: int) -> tuple[Node, int]:
    node = Node("if", _tree(_tag(pieces[at])[1]))
    node.body, at = _block(pieces, at + 1)
    following = _tag(pieces[at])[0] if at < len(pieces) else ""
    if following == "elif":
        nested, at = _condition(pieces, at)
        node.otherwise = [nested]
    else:
        if following == "else":
            node.otherwise, at = _block(pieces, at + 1)
        _expect(pieces, at, "endif")
    return node, at


def _expect(pieces: list[str], at: int, name: str) -> None:
    if at >= len(pieces) or _tag(pieces[at])[:1] != [name]:
        raise TemplateError(f"missing {name}")


def _tree(source: str) -> ast.expr:
    try:
        return ast.parse(source.strip(), mode="eval").body
    except SyntaxError as error:
        raise TemplateError(f"bad expression {source.strip()}") from error


def _expression(tree: ast.expr, filters: Mapping[str, Callable]) -> tuple[Expression, bool]:
    """The expression's closure, and whether its value is the same in every scope."""
    fixed = True

    def build(node: ast.expr) -> Expression:
        nonlocal fixed
        match node:
            case ast.Constant(value=str() | int() | float() | None as value):
                return lambda scope: value
            case ast.Name(id=name):
                fixed = False
                return lambda scope: _get(scope, name)
            case ast.Attribute(value=inner, attr=name) | ast.Subscript(value=inner, slice=ast.Constant(value=name)):
                of = build(inner)
                return lambda scope: _get(of(scope), name)
            case ast.BinOp(left=left, op=ast.BitOr(), right=ast.Name(id=name)) if name in filters:
                value, apply = build(left), filters[name]
                return lambda scope: apply(value(scope))
            case ast.BinOp(left=left, op=ast.Add(), right=right):
                a, b = build(left), build(right)
                return lambda scope: a(scope) + b(scope)
            case ast.UnaryOp(op=ast.Not(), operand=inner):
                value = build(inner)
                return lambda scope: not value(scope)
            case ast.BoolOp(op=op, values=values):
                parts, every = [build(v) for v in values], isinstance(op, ast.And)
                return lambda scope: (all if every else any)(part(scope) for part in parts)
            case ast.Compare(left=left, ops=[op], comparators=[right]) if type(op) in COMPARISONS:
                a, b, compare = build(left), build(right), COMPARISONS[type(op)]
                return lambda scope: compare(a(scope), b(scope))
        raise TemplateError(f"{ast.unparse(node)} isn't allowed")

    return build(tree), fixed


def _get(of: Any, name: Any) -> Any:
    if not isinstance(of, Mapping) or name not in of:
        raise TemplateError(f"no field {name}")
    return of[name]


def _text(value: Any) -> str:
    return "" if value is None else str(value)


def fold(nodes: list[Node], filters: Mapping[str, Callable]) -> list[Node]:
    """The tree with constant outputs as text, constant conditions decided and texts joined."""
    folded: list[Node] = []
    for node in nodes:
        parts = [Node(node.kind, node.value, fold(node.body, filters), node.name, fold(node.otherwise, filters))]
        if node.kind in ("output", "if"):
            value, fixed = _expression(node.value, filters)
            if fixed:
                parts = [Node("text", _text(value({})))] if node.kind == "output" else (
                    parts[0].body if value({}) else parts[0].otherwise
                )
        for part in parts:
            if part.kind == "text" and folded and folded[-1].kind == "text":
                folded[-1] = Node("text", folded[-1].value + part.value)
            else:
                folded.append(part)
    return folded


def _closure(nodes: list[Node], filters: Mapping[str, Callable]) -> Callable[[Scope, Output], None]:
    steps = [_step(node, filters) for node in nodes]

    def run(scope: Scope, out: Output) -> None:
        for step in steps:
            step(scope, out)

    return run


def _step(node: Node, filters: Mapping[str, Callable]) -> Callable[[Scope, Output], None]:
    if node.kind == "text":
        return lambda scope, out: out.add(node.value)
    body = _closure(node.body, filters)
    if node.kind == "generation":

        def generation(scope: Scope, out: Output) -> None:
            start = out.length
            body(scope, out)
            out.spans.append((start, out.length))

        return generation
    value, _ = _expression(node.value, filters)
    if node.kind == "output":
        return lambda scope, out: out.add(_text(value(scope)))
    if node.kind == "if":
        otherwise = _closure(node.otherwise, filters)
        return lambda scope, out: (body if value(scope) else otherwise)(scope, out)

    def loop(scope: Scope, out: Output) -> None:
        items = value(scope)
        for i, item in enumerate(items):
            state = {"index": i + 1, "first": i == 0, "last": i == len(items) - 1}
            body(scope | {node.name: item, "loop": state}, out)

    return loop


def compile_template(
    source: str, filters: Mapping[str, Callable] | None = None
) -> Callable[[Scope], tuple[str, list[tuple[int, int]]]]:
    """A function from a scope to the rendered text and its generation spans."""
    filters = filters or {}
    run = _closure(fold(parse(source), filters), filters)

    def render(scope: Scope) -> tuple[str, list[tuple[int, int]]]:
        out = Output()
        run(scope, out)
        return "".join(out.parts), out.spans

    return render
