"""Detect and redact credentials without a shuffle.

Three regular expressions catch the common formats. In addition, texts are lexed into name/literal pairs (see
`parse_assignments`), and each literal is scored by the name it is ultimately assigned to. This finds passwords with
punctuation, secrets stored under other names, and secrets assigned indirectly through a harmless-looking constant.
"""

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from railtally.llm.assignments import Value, parse_assignments
from railtally.llm.frames import apply_blockwise_udf, sanitized_text
from railtally.workers import configure_workers

# Maps each kind to a regex whose last group captures the secret, and the minimum length of that group.
PATTERNS = {
    "assign": (
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            re.I | re.A,
        ),
        6,
    ),
    "access": (re.compile(r"(AKIA[A-Z0-9]+)"), 20),
    "hex": (re.compile(r"([0-9a-f]{24,})"), 24),
}
KINDS = [*PATTERNS, "literal", "constant"]

# How strongly a word (or two adjacent words concatenated) in a name indicates that its value is a secret.
SENSITIVE_WORDS = {
    **dict.fromkeys(
        [
            "password",
            "passwd",
            "passphrase",
            "secret",
            "apikey",
            "privatekey",
            "accesskey",
        ],
        1.0,
    ),
    **dict.fromkeys(
        [
            "token",
            "credential",
            "credentials",
            "pwd",
            "signingkey",
            "encryptionkey",
            "masterkey",
        ],
        0.9,
    ),
    **dict.fromkeys(
        ["pass", "auth", "authorization", "bearer", "connectionstring", "dsn"], 0.7
    ),
    **dict.fromkeys(["key", "salt", "session", "cookie"], 0.5),
}
# A name ending in one of these words holds metadata about a secret, not the secret itself.
METADATA_WORDS = frozenset(
    "name id type kind file path dir url uri endpoint length size count limit header field label hint prompt "
    "policy pattern expiry ttl timeout env".split()
)
_NAME_WORD = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")

MIN_VALUE_LENGTH = 6
MAX_MEAN_WORD_LENGTH = 20
MIN_SCORE = 0.5


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    secret_start: int
    name: str | None
    score: float


SPANS_ARROW_TYPE = pa.list_(
    pa.struct(
        zip(Span._fields, [pa.string(), *[pa.int64()] * 3, pa.string(), pa.float64()])
    )
)
SPANS_DDL = "array<struct<kind string, start long, end long, secret_start long, name string, score double>>"


def find_secrets(docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Add `secrets`, the spans detected in the full `text`, as code point offsets with an exclusive end.

    Each span has a `kind` from KINDS, the `name` it is assigned to (if any) and a `score`. A regex span covers the
    whole match, and the secret itself begins at `secret_start`. Spans are sorted by start, then by KINDS order,
    and may overlap. A null or empty text has no spans. Rows are scanned independently, duplicates get the same
    spans, and empty input returns an empty DataFrame.
    """

    def scan_block(texts: pa.Array) -> pa.Array:
        return pa.array(
            [scan_text(text, min_score) for text in texts.to_pylist()], SPANS_ARROW_TYPE
        )

    configure_workers(docs.sparkSession)
    return docs.withColumn(
        "secrets", apply_blockwise_udf(scan_block, SPANS_DDL, sanitized_text())
    )


def redact_secrets(
    docs: DataFrame, mask: str = "[REDACTED]", min_score: float = MIN_SCORE
) -> DataFrame:
    """Replace each secret in `text` with `mask`, merging overlapping secrets. A null text stays null."""

    def redact_block(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _mask_spans(text, scan_text(text, min_score), mask)
                for text in texts.to_pylist()
            ],
            pa.string(),
        )

    configure_workers(docs.sparkSession)
    return docs.withColumn(
        "text",
        when(
            col("text").isNotNull(),
            apply_blockwise_udf(redact_block, "string", sanitized_text()),
        ),
    )


def scan_text(text: str, min_score: float = MIN_SCORE) -> list[Span]:
    """Return all regex matches, plus any sensitive literals that don't duplicate a match."""
    pattern_spans = list(_find_pattern_matches(text))
    matched_ranges = {(span.secret_start, span.end) for span in pattern_spans}
    literal_spans = [
        span
        for span in _find_sensitive_literals(text, min_score)
        if (span.start, span.end) not in matched_ranges
    ]
    return sorted(
        [*pattern_spans, *literal_spans],
        key=lambda span: (span.start, KINDS.index(span.kind)),
    )


def name_weight(name: str) -> float:
    """Score a name's sensitivity from 0 to 1 based on its words, in any common naming convention."""
    words = [word.lower() for word in _NAME_WORD.findall(name)]
    if not words or words[-1] in METADATA_WORDS:
        return 0.0
    return max(
        SENSITIVE_WORDS.get(word, 0.0)
        for word in [*words, *map(str.__add__, words, words[1:])]
    )


def _value_weight(value: Value) -> float:
    """Score how much a value looks like a credential.

    Quotes and mixed character classes raise the score, whereas a plain word after a colon is treated as prose.
    """
    traits = value.traits
    if traits.length < MIN_VALUE_LENGTH or traits.is_placeholder:
        return 0.0
    is_sentence = traits.spaces > max(3, traits.length / MAX_MEAN_WORD_LENGTH)
    return (
        min(0.3 * max(traits.classes.bit_count(), 1) + 0.35 * value.data, 0.95)
        - 0.4 * is_sentence
    )


def _find_pattern_matches(text: str) -> Iterator[Span]:
    for kind, (pattern, min_length) in PATTERNS.items():
        for match in pattern.finditer(text):
            if len(match[pattern.groups]) >= min_length:
                name = match[1] if pattern.groups > 1 else None
                yield Span(kind, *match.span(), match.start(pattern.groups), name, 1.0)


def _find_sensitive_literals(text: str, min_score: float) -> Iterator[Span]:
    """Yield each literal once, under the first sensitive name it is assigned to, directly or through constants.

    If several literals share an end offset, only the outermost is reported.
    """
    visited, seen_ends = set(), set()
    for name, value in parse_assignments(text):
        score = name_weight(name) and name_weight(name) * _value_weight(value)
        stack = [value] if score > 0 and score >= min_score else []
        while stack:
            current = stack.pop()
            if current not in visited:
                visited.add(current)
                stack += current.constants
                kind = "literal" if current is value else "constant"
                for start, end in current.literals:
                    if end not in seen_ends:
                        seen_ends.add(end)
                        yield Span(kind, start, end, start, name, score)


def _mask_spans(text: str, spans: list[Span], mask: str) -> str:
    parts, cursor = [], 0
    for start, end in sorted((span.secret_start, span.end) for span in spans):
        if start >= cursor:
            parts += [text[cursor:start], mask]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
