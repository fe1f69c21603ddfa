"""Detect and redact secrets: matches of three fixed patterns, plus hard-to-guess values in a credential context.

The guess cost distinguishes real passwords from the placeholders and ordinary words used in documentation.
Both operators are narrow transformations and require no shuffle.
"""

import json
import re
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce

from meterhouse.llm.guesses import GuessModel
from meterhouse.llm.texts import apply_arrow_udf, sanitize_text

# Secret kind -> (regex whose only capture group is the secret, minimum secret length).
SECRET_PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    "access": ("(AKIA[A-Z0-9]+)", 18),
    "hex": ("([0-9a-f]{16,})", 16),
}
PASSWORD_KIND = "password"

# Threshold in log10(guesses), set above the cost of any single word or date.
MIN_GUESS_COST = 5.5

# The most common passwords and placeholders, which an attacker tries before any dictionary.
COMMON_PASSWORDS = """
    password 123456 12345678 123456789 qwerty abc123 123 1234 12345 admin letmein welcome iloveyou monkey dragon
    changeme secret example test default none null true false redacted placeholder your here token key api
""".split()

# Credential keywords in English, German, French and Spanish.
_SECRET_KEYWORDS = (
    "pass(?:word|wd|phrase|code)|pwd|secret|token|credential|(?:api|access|private|auth)[ _-]?key"
    "|passwort|kennwort|mot de passe|contraseña"
)
_VALUE_PATTERN = r"""(?:"([^"\n]+)"|'([^'\n]+)'|["']?([^\s"']*[^\s"'.,;:)\]]))"""
_QUOTED_GROUPS = (1, 2)

# Matches a credential value in an assignment, sentence, CLI option, HTTP header, XML element or URL.
_CONTEXT_PATTERN = re.compile(
    rf"""(?:(?:{_SECRET_KEYWORDS})(?:s|[_-]\w{{1,16}})?["']?[\x20\t]*(?::=|=>|[:=])[\x20\t]*
    |(?:{_SECRET_KEYWORDS})\x20(?:is|was|ist|est|es):?\x20+(?=[^\s\d!@#$%^&*_+]*[\d!@#$%^&*_+])
    |--(?:{_SECRET_KEYWORDS})\x20+
    |authorization:\x20*(?:bearer|basic)\x20+){_VALUE_PATTERN}
    |(?:{_SECRET_KEYWORDS})>([^\s<>]+)</
    |://[^\s/:@]+:([^\s/@]+)@""".replace(
        "\n    ", ""
    ),
    re.IGNORECASE,
)

# Values that reference a secret rather than contain one: variables, template placeholders and function calls.
_VARIABLE_REFERENCE = re.compile(
    r"\$[A-Z_][A-Z0-9_]*$|\$[{(]|\{|<[\w -]+>|\[\w+$|%\w+%$|[A-Za-z_]+(?:\.[A-Za-z_]+)+(?:$|[(\[])"
)
_FUNCTION_CALL = re.compile(r"""[a-z_][A-Za-z_]*\((?:[a-z_.]*[),](?![^\s,;)])|["'])""")

# Text that matches none of these contains no secret, so a linear-time scan rules out nearly all rows.
_PREFILTER_PATTERN = (
    f"(?i:{_SECRET_KEYWORDS}|authorization:)|://[^/]*@|AKIA|[0-9a-f]{{16}}"
)

_SPAN_FIELDS = {
    "kind": pa.string(),
    "start": pa.int32(),
    "end": pa.int32(),
    "guess_cost": pa.float64(),
    "match_start": pa.int32(),
}
_SPANS_TYPE = pa.list_(pa.struct(_SPAN_FIELDS))


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    guess_cost: float | None
    match_start: int


def load_ranked_words(tokenizer_path: str) -> list[str]:
    """Load whole words from a BPE vocabulary with end-of-word markers, by id (earlier merges are more frequent)."""
    vocabulary = json.loads(Path(tokenizer_path).read_text("utf-8"))["model"]["vocab"]
    matches = (
        re.fullmatch("([a-z]{3,})</w>", token)
        for token in sorted(vocabulary, key=vocabulary.get)
    )
    return [match[1] for match in matches if match]


def find_secrets(
    docs: DataFrame,
    words: Sequence[str] = (),
    *,
    text: str = "text",
    min_cost: float = MIN_GUESS_COST,
) -> DataFrame:
    """Add a ``secrets`` array of spans: ``kind``, ``start`` and exclusive ``end`` in code points, and ``guess_cost``.

    Matches of ``SECRET_PATTERNS`` are always reported, with a null cost. A value in a credential context is reported
    as a ``password`` if its guess cost, given the dictionary ``words``, is at least ``min_cost``. Spans of different
    kinds may overlap and are ordered by start, then kind. Null or empty text yields no spans.

    ``match_start`` is the offset of the full match: the keyword for ``assign``, and ``start`` for other kinds.
    """
    schema = "array<struct<kind string, start int, end int, guess_cost double, match_start int>>"
    return docs.withColumn(
        "secrets",
        _secret_scan_column(
            lambda _, spans: spans, _SPANS_TYPE, schema, text, words, min_cost
        ),
    )


def redact_secrets(
    docs: DataFrame,
    words: Sequence[str] = (),
    *,
    text: str = "text",
    min_cost: float = MIN_GUESS_COST,
    mask: str = "[SECRET]",
) -> DataFrame:
    """Replace each secret with ``mask``, merging overlapping spans. Nulls and text without secrets are unchanged."""

    def redact(original: str, spans: list[Span]) -> str | None:
        segments, last_end = [], 0
        for span in spans:
            if span.start > last_end or not segments:
                segments.append(original[last_end : span.start])
            last_end = max(last_end, span.end)
        return mask.join([*segments, original[last_end:]]) if spans else None

    return docs.withColumn(
        text,
        coalesce(
            _secret_scan_column(redact, pa.string(), "string", text, words, min_cost),
            text,
        ),
    )


def _secret_scan_column(
    result_fn: Callable,
    arrow_type: pa.DataType,
    return_type: str,
    text: str,
    words: Sequence[str],
    min_cost: float,
) -> Column:
    """Build a column of ``result_fn(text, spans)``. Text that does not match the prefilter is passed as empty."""

    def build_scanner():
        model = GuessModel([*COMMON_PASSWORDS, *words])

        def scan_batch(texts: pa.Array) -> pa.Array:
            candidates = pc.if_else(
                pc.match_substring_regex(texts, _PREFILTER_PATTERN), texts, ""
            ).to_pylist()
            spans = (
                sorted(
                    _find_secret_spans(doc, model, min_cost),
                    key=lambda span: span.start,
                )
                for doc in candidates
            )
            return pa.array(map(result_fn, candidates, spans), arrow_type)

        return scan_batch

    return apply_arrow_udf(build_scanner, return_type, sanitize_text(text))


def _find_secret_spans(text: str, model: GuessModel, min_cost: float) -> Iterator[Span]:
    for kind, (pattern, min_length) in SECRET_PATTERNS.items():
        matches = re.finditer(pattern, text, re.ASCII)
        yield from (
            Span(kind, *match.span(1), None, match.start())
            for match in matches
            if len(match[1]) >= min_length
        )
    position = last_end = 0
    while context := _CONTEXT_PATTERN.search(text, position):
        value, (start, end) = context[context.lastindex], context.span(
            context.lastindex
        )
        # Rescan quoted values: they may contain more credentials, and an apparent closing quote may open the next value.
        position = start if context.lastindex in _QUOTED_GROUPS else context.end()
        if (
            end <= last_end
            or _VARIABLE_REFERENCE.match(value)
            or _FUNCTION_CALL.match(text, start)
        ):
            continue
        if (cost := model.cost(value)) >= min_cost:
            last_end = end
            yield Span(PASSWORD_KIND, start, end, cost, start)
