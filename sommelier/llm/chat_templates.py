"""Chat formatting with compiled templates.

A template is text with ``{{ expression }}``, ``{% for x in y %}``, ``{% if %}``
/ ``{% else %}`` and ``{% generation %}``, which marks what a model is trained
to write. It is parsed into a syntax tree, constant parts are folded, and the
tree becomes nested Python closures; nothing in a template can call Python.
Expressions are names with fields (``turn.role``), quoted strings, ``==``,
``!=``, ``+`` and the filters in ``FILTERS``.

``escape`` puts a backslash behind every ``<`` and ``[``. Control strings begin
with one of the two, so none can occur inside an escaped text, and taking the
backslashes out again restores it exactly.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sommelier.session import ship_package

TURNS = ("{% for turn in turns %}<|turn|>{{ turn.role | escape }}<|text|>"
         "{% if turn.role == 'assistant' %}{% generation %}{{ turn.text | escape }}{% endgeneration %}"
         "{% else %}{{ turn.text | escape }}{% endif %}<|end|>{% endfor %}")
TURN = re.compile(r"<\|turn\|>(.*?)<\|text\|>(.*?)<\|end\|>", re.DOTALL)


def escape(text: str) -> str:
    return text.replace("<", "<\\").replace("[", "[\\")


def unescape(text: str) -> str:
    return text.replace("<\\", "<").replace("[\\", "[")


FILTERS: dict[str, Callable[[str], str]] = {"escape": escape, "trim": str.strip, "upper": str.upper}


class TemplateError(ValueError):
    """A template that does not follow the language."""


class Constant(NamedTuple):
    value: object


class Field(NamedTuple):
    path: tuple[str, ...]


class Apply(NamedTuple):
    function: Callable
    arguments: tuple


class Output(NamedTuple):
    expression: tuple


class Block(NamedTuple):
    parts: tuple


class If(NamedTuple):
    condition: tuple
    then: Block
    otherwise: Block


class For(NamedTuple):
    name: str
    items: tuple
    body: Block


class Generation(NamedTuple):
    body: Block


_TAG = re.compile(r"(\{\{.*?\}\}|\{%.*?%\})", re.DOTALL)
_WORD = re.compile(r"\s*('[^']*'|\"[^\"]*\"|[A-Za-z_][\w.]*|==|!=|[+|])")
_OPERATORS = {"==": lambda a, b: a == b, "!=": lambda a, b: a != b}


def _expression(source: str):
    words, at = [], 0
    source = source.rstrip()
    while at < len(source):
        if not (word := _WORD.match(source, at)):
            raise TemplateError(f"cannot read {source[at:]!r}")
        words.append(word[1])
        at = word.end()

    def atom():
        if not words or words[0] in ("==", "!=", "+", "|"):
            raise TemplateError(f"value missing in {source!r}")
        word = words.pop(0)
        value = Constant(word[1:-1]) if word[0] in "'\"" else Field(tuple(word.split(".")))
        while words[:1] == ["|"]:
            if len(words) < 2 or words[1] not in FILTERS:
                raise TemplateError(f"unknown filter in {source!r}")
            value = Apply(FILTERS[words[1]], (value,))
            del words[:2]
        return value

    def joined():
        value = atom()
        while words[:1] == ["+"]:
            del words[0]
            value = Apply(lambda a, b: a + b, (value, atom()))
        return value

    value = joined()
    if words and words[0] in _OPERATORS:
        value = Apply(_OPERATORS[words.pop(0)], (value, joined()))
    if words:
        raise TemplateError(f"{words[0]!r} is out of place in {source!r}")
    return value


def parse(template: str) -> Block:
    """The syntax tree of a template."""
    pieces = [p for p in _TAG.split(template) if p]

    def block(*ends: str) -> tuple[Block, str]:
        parts = []
        while pieces:
            piece = pieces.pop(0)
            if piece.startswith("{{"):
                parts.append(Output(_expression(piece[2:-2])))
            elif not piece.startswith("{%"):
                parts.append(Output(Constant(piece)))
            else:
                name, _, rest = piece[2:-2].strip().partition(" ")
                if name in ends:
                    return Block(tuple(parts)), name
                if name == "for" and (loop := re.fullmatch(r"(\w+)\s+in\s+(.+)", rest.strip())):
                    parts.append(For(loop[1], _expression(loop[2]), block("endfor")[0]))
                elif name == "if":
                    then, end = block("else", "endif")
                    parts.append(If(_expression(rest), then, block("endif")[0] if end == "else" else Block(())))
                elif name == "generation":
                    parts.append(Generation(block("endgeneration")[0]))
                else:
                    raise TemplateError(f"unexpected tag {piece!r}")
        if ends:
            raise TemplateError(f"missing {ends[-1]}")
        return Block(tuple(parts)), ""

    return block()[0]


def fold(node):
    """The same tree with constant expressions, conditions and neighbouring texts worked out."""
    match node:
        case Apply(function, arguments):
            arguments = tuple(map(fold, arguments))
            if all(isinstance(a, Constant) for a in arguments):
                return Constant(function(*(a.value for a in arguments)))
            return Apply(function, arguments)
        case Output(expression):
            return Output(fold(expression))
        case If(condition, then, otherwise):
            condition = fold(condition)
            if isinstance(condition, Constant):
                return fold(then if condition.value else otherwise)
            return If(condition, fold(then), fold(otherwise))
        case For(name, items, body):
            return For(name, fold(items), fold(body))
        case Generation(body):
            return Generation(fold(body))
        case Block(parts):
            done = []
            for part in map(fold, parts):
                for part in part.parts if isinstance(part, Block) else (part,):
                    if (done and isinstance(part, Output) and isinstance(part.expression, Constant)
                            and isinstance(done[-1], Output) and isinstance(done[-1].expression, Constant)):
                        part = Output(Constant(done.pop().expression.value + part.expression.value))
                    done.append(part)
            return Block(tuple(done))
    return node


class Written:
    """What a template has written so far, with the spans between generation marks."""

    def __init__(self):
        self.parts: list[str] = []
        self.length = 0
        self.spans: list[list[int]] = []


def _closure(node) -> Callable:
    """Expressions become functions of the scope; other nodes of (scope, written)."""
    match node:
        case Constant(value):
            return lambda scope: value
        case Field((name, *fields)):
            def look_up(scope):
                value = scope.get(name)
                for field in fields:
                    value = value.get(field) if isinstance(value, dict) else None
                return "" if value is None else value
            return look_up
        case Apply(function, arguments):
            inner = [_closure(a) for a in arguments]
            return lambda scope: function(*(a(scope) for a in inner))
        case Output(expression):
            value = _closure(expression)

            def output(scope, written):
                text = value(scope)
                written.parts.append(text)
                written.length += len(text)
            return output
        case If(condition, then, otherwise):
            holds, yes, no = map(_closure, (condition, then, otherwise))
            return lambda scope, written: (yes if holds(scope) else no)(scope, written)
        case For(name, items, body):
            values, each = _closure(items), _closure(body)

            def loop(scope, written):
                for value in values(scope):
                    each({**scope, name: value}, written)
            return loop
        case Generation(body):
            inner_block = _closure(body)

            def generation(scope, written):
                start = written.length
                inner_block(scope, written)
                written.spans.append([start, written.length])
            return generation
        case Block(parts):
            steps = [_closure(p) for p in parts]

            def run(scope, written):
                for step in steps:
                    step(scope, written)
            return run
    raise TemplateError(f"cannot compile {node!r}")


def compile_template(template: str) -> Callable[[dict], tuple[str, list[list[int]]]]:
    """A function from the variables to (text, spans of it that a model should learn to write)."""
    run = _closure(fold(parse(template)))

    def render(variables: dict) -> tuple[str, list[list[int]]]:
        written = Written()
        run(variables, written)
        return "".join(written.parts), written.spans
    return render


def format_conversations(conversations: DataFrame, template: str = TURNS) -> DataFrame:
    """One formatted text per conversation: conv_id, formatted, loss_spans.

    ``loss_spans`` are [start, end) in code points. Turns come in order of
    ``turn``, then role and text, nulls first; repeated rows are repeated turns;
    a null role or text is empty; further columns are ignored. A conversation is
    one value of the result, so it has to fit into a row.
    """
    ship_package(conversations.sparkSession)
    compile_template(template)  # a faulty template fails here, not in a task

    @F.pandas_udf("formatted string, loss_spans array<array<int>>")
    def render(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        run = compile_template(template)
        for batch in batches:
            yield pd.DataFrame([run({"turns": [t if isinstance(t, dict) else t.asDict() for t in turns]})
                                for turns in batch], columns=["formatted", "loss_spans"])

    turns = F.sort_array(F.collect_list(F.struct("turn", "role", "text")))
    return (conversations.groupBy("conv_id").agg(turns.alias("turns"))
            .select("conv_id", render("turns").alias("out")).select("conv_id", "out.*"))


def read_conversations(formatted: DataFrame) -> DataFrame:
    """What texts in the default format hold: conv_id, formatted, turns (role, text), loss_text."""
    ship_package(formatted.sparkSession)

    @F.pandas_udf("turns array<struct<role:string,text:string>>, loss_text string")
    def read(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        return pd.DataFrame({
            "turns": [[{"role": unescape(r), "text": unescape(t)} for r, t in TURN.findall(text)]
                      for text in texts],
            "loss_text": ["".join(unescape(text[a:b]) for a, b in marks) for text, marks in zip(texts, spans)]})

    return (formatted.withColumn("back", read("formatted", "loss_spans"))
            .select("conv_id", "formatted", "back.*"))
