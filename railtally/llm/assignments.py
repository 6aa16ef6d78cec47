"""Lexer that extracts literal assignments from text, covering common language and config file syntaxes.

The lexer scans from one assignment target to the next and parses expressions only there, so an apostrophe in
prose between code snippets can't open a string. Literals such as connection strings contain nested assignments
and are lexed recursively, to any depth. Names and values may have any length, and runtime is linear in the input.
"""

import re
import sys
from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

_NAME = r"[A-Za-z_][\w.-]*+"
_TEXT_TYPE = r"(?i:&?(?:'static[ ])?(?:secret)?str(?:ing)?|(?:\[\])?bytes?|text|n?(?:var)?char2?(?:\(\w++\))?)"
_TARGET = re.compile(
    rf"""(?<![\w.-])(?P<name>[\w.-]++(?:\[[0-9A-Z_]*+\])?)["']?\]?     # name, name[32], "name", table["name"]
        (?: [ \t]*+:[ \t]*+(?:[\w.]++[\[<])*+{_TEXT_TYPE}[\]>?]*+      # name: Optional[str]
            (?:[ ]?\|[ ]?\w++)?(?=[ \t]*+=)
          | [ \t]++(?:As[ ])?{_TEXT_TYPE}(?=[ \t]*+:?=)                # name string
        )?
        [ \t]*+(?::=|=>|=(?!=)|:(?!:|//))
      | <(?P<element>{_NAME})>
      | \#define[ \t]++(?P<macro>\w++)[ \t]
      | (?<![\w-])--(?P<option>[A-Za-z][\w-]*+)[ \t]
      | \.set(?P<setter>[A-Z]\w*+)\(
    """,
    re.VERBOSE | re.ASCII,
)
_TERM = re.compile(
    rf"""[bfru]{{0,2}}(?P<quote>\"\"\"|''')(?P<long>(?s:.*?))(?P=quote)
      | [bfru]{{0,2}}(?P<mark>["'`])(?P<short>(?:\\.|(?!(?P=mark))[^\\\n])*+)(?P=mark)
      | (?P<bare>(?:\$\{{{_NAME}\}}|&(?!\w+=)|[^\s"'`,;&<>(){{}}\[\]])++)(?P<call>[(\[])?
    """,
    re.VERBOSE | re.ASCII,
)
# YAML block scalar: the indented lines after `|` or `>`, up to a line that starts another block scalar.
_BLOCK_SCALAR_HEADER = r"[ \t]++[|>][-+0-9]*+[ \t]*+\r?\n"
_BLOCK_SCALAR_LINE = rf"(?![^\n]*?:{_BLOCK_SCALAR_HEADER})[^\r\n]++"
_BLOCK_SCALAR = re.compile(
    rf"{_BLOCK_SCALAR_HEADER}(?P<indent>[ \t]++)(?P<lines>{_BLOCK_SCALAR_LINE}(?:[\r\n]++(?P=indent){_BLOCK_SCALAR_LINE})*+)"
)
_VALUE_PREFIX = re.compile(
    r"[ \t]*+(?P<line_break>\s++)?(?P<brackets>[(\[{][\s(\[{]*+)?"
)
_CONCATENATION = re.compile(r"[ \t]*+(?:\+|\|\||\.\.?(?=[ \t]))\s*+")
_BESIDE = re.compile(r"[ \t]*+(?:\\\r?\n[ \t]*+)?")
_LISTED = re.compile(r"[\s,+]*+")
_KEY_SEPARATOR = re.compile(r"[ \t]*+(?::|=>)")
_VARIABLE = re.compile(r"[A-Za-z]*+(?:[._][A-Za-z]*+)++")
_INTERPOLATION = re.compile(rf"\$?\{{({_NAME})\}}|\$(\w+)", re.ASCII)

_CHARACTER_CLASSES = [
    re.compile(pattern)
    for pattern in (r"[a-z]", r"(?<=.)[A-Z]", r"[0-9]", r"[^\w\s]\w")
]
_PLACEHOLDER_VALUE = re.compile(
    r"<.*>|\$\{.*\}|\$[A-Z_]+|\{\{.*\}\}|%\(?\w*\)?s|\[.*\]|true|false|null|none|undefined",
    re.I,
)
_PLACEHOLDER_WORD = re.compile(
    r"\Ayour[_ -]|example|placeholder|changeme|redacted", re.I
)

# Keys whose value names the next entry, as in `name: DB_PASSWORD` with `value: ...`, or `<add key="..." value="..."/>`.
_NAMING_KEYS = {"name", "key"}


class Traits(NamedTuple):
    """Summary features of a value. Traits can be merged, so concatenated strings never need to be materialized."""

    length: int = 0
    spaces: int = 0
    classes: int = 0
    is_stand_in: bool = True
    is_sample: bool = False
    sole_character: str | None = None

    @classmethod
    def of(cls, text: str) -> "Traits":
        class_mask = sum(
            1 << bit
            for bit, pattern in enumerate(_CHARACTER_CLASSES)
            if pattern.search(text)
        )
        placeholder_flags = bool(_PLACEHOLDER_VALUE.fullmatch(text)), bool(
            _PLACEHOLDER_WORD.search(text)
        )
        return cls(
            len(text),
            text.count(" "),
            class_mask,
            *placeholder_flags,
            None if text.strip(text[:1]) else text[:1],
        )

    def followed_by(self, other: "Traits") -> "Traits":
        if not self.length or not other.length:
            return self if self.length else other
        return Traits(
            min(self.length + other.length, sys.maxsize),
            min(self.spaces + other.spaces, sys.maxsize),
            self.classes | other.classes,
            self.is_stand_in and other.is_stand_in,
            self.is_sample or other.is_sample,
            (
                self.sole_character
                if self.sole_character == other.sole_character
                else None
            ),
        )

    @property
    def is_placeholder(self) -> bool:
        return self.is_stand_in or self.is_sample or self.sole_character is not None


@dataclass(eq=False)
class Value:
    """A parsed expression's literal spans and referenced constants. `data` is true if it is known not to be prose."""

    traits: Traits = Traits()
    data: bool = False
    literals: list[tuple[int, int]] = field(default_factory=list)
    constants: list["Value"] = field(default_factory=list)

    def add_literal(self, text: str, start: int, end: int) -> None:
        if start < end:
            self.literals.append((start, end))
            self.traits = self.traits.followed_by(Traits.of(text[start:end]))

    def add_constant(self, constant: "Value") -> None:
        self.constants.append(constant)
        self.data |= constant.data
        self.traits = self.traits.followed_by(constant.traits)


class _Segment(NamedTuple):
    start: int
    end: int
    is_bare: bool = False


def parse_assignments(text: str) -> Iterator[tuple[str, Value]]:
    """Yield `(name, value)` for each assignment, resolving references to their most recently assigned value."""
    constants: dict[str, Value] = {}
    stack = [_Segment(0, len(text))]
    pending_name = None
    while stack:
        start, end, is_bare = stack.pop()
        if is_bare:
            yield from _parse_chained_assignments(text, start, end, constants)
        elif target := _TARGET.search(text, start, end):
            name = target[target.lastgroup]
            nested_segments = []
            value, value_end = _value(text, target, end, constants, nested_segments)
            if name.lower() == "value" and pending_name:
                name = pending_name
            pending_name = (
                text[target.end() : value_end].strip(" \t\"'")
                if name.lower() in _NAMING_KEYS
                else None
            )
            constants[name] = value
            yield name, value
            stack += [_Segment(value_end, end), *reversed(nested_segments)]


def _parse_chained_assignments(
    text: str, start: int, end: int, constants: dict[str, Value]
) -> list[tuple[str, Value]]:
    """Parse assignments in an unquoted value like `a=b=c`. Each value runs to the end, so parse right to left."""
    assignments = []
    traits = Traits()
    value_start = end
    for target in reversed(list(_TARGET.finditer(text, start, end))):
        value = Value(data=_is_env_assignment(target))
        fragment = text[target.end() : value_start]
        traits = Traits.of(fragment).followed_by(traits)
        value_start = target.end()
        if assignments:
            value.traits, value.literals = traits, [(value_start, end)]
        else:
            _add_unquoted_value(value, text, value_start, end, constants)
        constants[target[target.lastgroup]] = value
        assignments.append((target[target.lastgroup], value))
    return assignments[::-1]


def _value(
    text: str,
    target: re.Match,
    end: int,
    constants: dict[str, Value],
    nested_segments: list[_Segment],
) -> tuple[Value, int]:
    """Parse concatenated, adjacent or bracketed literals and names, appending each literal to `nested_segments`.

    A call or subscript has no known value and ends the expression. After a line break, a bracket or another
    literal, only a quoted string or a known constant continues the expression, and a quoted key ends it.
    """
    value = Value(data=_is_env_assignment(target))
    value_end = target.end()
    if block := _BLOCK_SCALAR.match(text, value_end, end):
        value.data = True
        value.add_literal(text, *block.span("lines"))
        nested_segments.append(_Segment(*block.span("lines")))
        return value, block.end()

    prefix = _VALUE_PREFIX.match(text, value_end, end)
    position = prefix.end()
    expects_term = prefix.lastgroup is None
    while term := _TERM.match(text, position, end):
        is_bare = term["bare"] is not None
        is_resolvable = not is_bare or (
            prefix["brackets"] and term["bare"] in constants
        )
        if not expects_term and (
            not is_resolvable or _KEY_SEPARATOR.match(text, term.end(), end)
        ):
            break
        value_end = term.end()
        if term["call"]:
            break
        value.data |= not is_bare
        (_add_unquoted_value if is_bare else _add_template)(
            value, text, *term.span(term.lastgroup), constants
        )
        nested_segments.append(_Segment(*term.span(term.lastgroup), is_bare))
        concat_operator = _CONCATENATION.match(text, value_end, end)
        if is_bare and not concat_operator and not prefix["brackets"]:
            return value, _find_resume_position(text, term, end)
        expects_term = concat_operator is not None
        position = (
            concat_operator
            or (_LISTED if prefix["brackets"] else _BESIDE).match(text, value_end, end)
        ).end()
    return value, value_end


def _find_resume_position(text: str, bare_term: re.Match, end: int) -> int:
    """Return where to resume after an unquoted value. A trailing target, as in `note: pwd="x"`, must be rescanned."""
    last_target = max(
        _TARGET.finditer(text, *bare_term.span()), key=re.Match.end, default=None
    )
    if last_target and last_target.end() == bare_term.end():
        return last_target.start()
    remainder_start = last_target.end() if last_target else bare_term.start()
    return (
        remainder_start
        if _TARGET.match(text, remainder_start, end)
        else bare_term.end()
    )


def _is_env_assignment(target: re.Match) -> bool:
    """Check for an env-style `NAME=word` assignment, whose value counts as data even when unquoted."""
    return target[0] == f"{target['name']}=" and target["name"].isupper()


def _add_unquoted_value(
    value: Value, text: str, start: int, end: int, constants: dict[str, Value]
) -> None:
    if constant := constants.get(text[start:end]):
        value.add_constant(constant)
    elif (value.data and not value.traits.length) or not _VARIABLE.fullmatch(
        text, start, end
    ):
        _add_template(value, text, start, end, constants)


def _add_template(
    value: Value, text: str, start: int, end: int, constants: dict[str, Value]
) -> None:
    for reference in _INTERPOLATION.finditer(text, start, end):
        if constant := constants.get(reference[1] or reference[2]):
            value.add_literal(text, start, reference.start())
            value.add_constant(constant)
            start = reference.end()
    value.add_literal(text, start, end)
