"""Estimate the guesses needed to crack a password from its minimum-cost segmentation (based on Wheeler, 2016).

All costs are base-10 logarithms of a guess count, so the costs of consecutive segments are additive.
"""

import heapq
import re
from array import array
from collections import defaultdict, deque
from collections.abc import Iterator, Sequence
from itertools import pairwise
from math import inf, log10
from operator import eq
from typing import NamedTuple

# US keyboard rows (unshifted and shifted), plus the alphabet modelled as a single-row keyboard.
_KEYBOARD_LAYOUTS = (
    (
        ("`1234567890-=", " qwertyuiop[]\\", " asdfghjkl;'", " zxcvbnm,./"),
        ("~!@#$%^&*()_+", " QWERTYUIOP{}|", ' ASDFGHJKL:"', " ZXCVBNM<>?"),
    ),
    (("abcdefghijklmnopqrstuvwxyz",), ("ABCDEFGHIJKLMNOPQRSTUVWXYZ",)),
)
_KEY_POSITIONS = [
    {
        key: (y, x)
        for rows in layout
        for y, row in enumerate(rows)
        for x, key in enumerate(row)
        if key != " "
    }
    for layout in _KEYBOARD_LAYOUTS
]

# (row, column) offsets from a key to its neighbours on a staggered keyboard.
_NEIGHBOUR_OFFSETS = ((0, -1), (0, 1), (-1, 0), (-1, 1), (1, -1), (1, 0))
_KEY_ADJACENCY = [
    {
        (a, b): (v - y, u - x)
        for a, (y, x) in positions.items()
        for b, (v, u) in positions.items()
        if (v - y, u - x) in _NEIGHBOUR_OFFSETS
    }
    for positions in _KEY_POSITIONS
]

# Maps leetspeak substitutions back to letters.
_LEET_TABLE = str.maketrans("013457@$!", "oieastasi")

_DAY = "(?:0?[1-9]|[12][0-9]|3[01])"
_MONTH = "(?:0?[1-9]|1[0-2])"
_YEAR = "(?:19|20)?[0-9]{2}"
_DATE = re.compile(
    rf"{_DAY}([-./_]?){_MONTH}\1{_YEAR}|{_MONTH}([-./_]?){_DAY}\2{_YEAR}|{_YEAR}([-./_]?){_MONTH}\3{_DAY}"
)
_STANDALONE_YEAR = re.compile("(?:19|20)[0-9]{2}")
_YEAR_SEARCH_SPACE = 100

# Penalty per additional segment: the attacker must guess which of the five pattern types comes next.
_SEGMENT_COST = log10(5)
_MIN_PATTERN_LENGTH = 3
_MAX_PATTERN_LENGTH = 24


class Segment(NamedTuple):
    pattern: str
    start: int
    end: int
    cost: float


class GuessModel:
    """Models an attacker who tries ``ranked_words`` (most common first), dates, repeats and keyboard walks."""

    def __init__(self, ranked_words: Sequence[str]):
        self._ranks = {
            word: rank for rank, word in enumerate(dict.fromkeys(ranked_words), 1)
        }
        self._beginnings = {
            word[:length] for word in self._ranks for length in range(1, len(word) + 1)
        }

    def cost(self, password: str) -> float:
        """Return the minimum segmentation cost, or 0 for an empty password."""
        return (
            deque(self._cheapest_endings(password), maxlen=1)[0][0] if password else 0.0
        )

    def split(self, password: str) -> list[Segment]:
        """Return the minimum-cost segmentation into pattern matches and brute-force spans."""
        last_segments = [segment for _, segment in self._cheapest_endings(password)]
        segments, end = [], len(password)
        while end:
            segments.append(last_segments[end - 1])
            end = segments[-1].start
        return segments[::-1]

    def _cheapest_endings(self, password: str) -> Iterator[tuple[float, Segment]]:
        """Yield the cost and last segment of each prefix's optimal segmentation, in linear time.

        ``prefix_costs[n]`` is the cost accumulated before a segment starting at ``n``. A character's brute-force cost
        is independent of where its span starts, so only the cheapest open span is tracked. Matches are consumed
        lazily, so memory stays at a few numbers per character regardless of the number of matches.
        """
        matches = self.patterns(password)
        matches_by_end = defaultdict(list)
        next_match = next(matches, None)
        prefix_costs = array("d", [0.0])
        span_start = 0
        span_cost = inf
        for end, character in enumerate(password, 1):
            while next_match and _match_position(next_match) <= end:
                matches_by_end[next_match.end].append(next_match)
                next_match = next(matches, None)
            if prefix_costs[-1] < prefix_costs[span_start] + span_cost:
                span_start, span_cost = end - 1, 0.0
            span_cost += brute_force_cost(character)
            min_cost = prefix_costs[span_start] + span_cost
            last_segment = None
            for segment in matches_by_end.pop(end, ()):
                if prefix_costs[segment.start] + segment.cost < min_cost:
                    min_cost = prefix_costs[segment.start] + segment.cost
                    last_segment = segment
            prefix_costs.append(min_cost + _SEGMENT_COST)
            yield min_cost, last_segment or Segment(
                "brute force", span_start, end, span_cost
            )

    def patterns(self, password: str) -> Iterator[Segment]:
        """Iterate over all pattern matches in the password, from left to right."""
        lowered = password.translate(
            {ord(character): character.lower()[0] for character in set(password)}
        )
        variants = dict.fromkeys([lowered, lowered.translate(_LEET_TABLE)])
        words = (self._words(password, lowered, variant) for variant in variants)
        walks = (
            _match_keyboard_walks(password, len(positions), adjacency)
            for positions, adjacency in zip(_KEY_POSITIONS, _KEY_ADJACENCY)
        )
        return heapq.merge(
            *words,
            _match_dates(password),
            *self._repeats(password),
            *walks,
            key=_match_position,
        )

    def _words(self, password: str, lowered: str, variant: str) -> Iterator[Segment]:
        for start in range(len(password)):
            end = start + _MIN_PATTERN_LENGTH
            while (
                end <= len(password)
                and (word := variant[start:end]) in self._beginnings
            ):
                if word in self._ranks:
                    substitutions = sum(
                        a != b for a, b in zip(word, lowered[start:end])
                    )
                    extra_bits = (
                        _capitalization_bits(password[start:end]) + substitutions
                    )
                    yield Segment(
                        "word",
                        start,
                        end,
                        log10(self._ranks[word]) + extra_bits * log10(2),
                    )
                end += 1

    def _repeats(self, password: str) -> list[Iterator[Segment]]:
        return [
            self._repeats_of(password, period)
            for period in range(1, min(_MAX_PATTERN_LENGTH, len(password) // 2) + 1)
        ]

    def _repeats_of(self, password: str, period: int) -> Iterator[Segment]:
        repeat_mask = bytes(map(eq, password, password[period:]))
        for run in re.finditer(b"\1{%d,}" % period, repeat_mask):
            start, unit_costs = run.start(), {}
            # Skip units that are themselves repeats; a shorter period already matches them.
            if (
                password[start : start + period]
                in password[start + 1 : start + 2 * period - 1]
            ):
                continue
            for end in range(start + 2 * period, run.end() + period + 1):
                if (unit := password[end - period : end]) not in unit_costs:
                    unit_costs[unit] = self.cost(unit)
                repeat_count = (end - start) // period
                yield Segment(
                    "repeat",
                    end - repeat_count * period,
                    end,
                    unit_costs[unit] + log10(repeat_count),
                )


def _match_position(segment: Segment) -> int:
    """Return a match's sort key: the end for repeats, which can start arbitrarily far back, otherwise the start."""
    return segment.end if segment.pattern == "repeat" else segment.start


def brute_force_cost(character: str) -> float:
    """Return the cost of brute-forcing the character's class: digits, lowercase letters, all letters, or symbols."""
    return log10(
        10
        if character.isdigit()
        else 26 if character.islower() else 52 if character.isalpha() else 33
    )


def _capitalization_bits(token: str) -> int:
    """Return the bits of entropy added by capitalisation. An initial capital or all caps adds one bit."""
    uppercase_count = sum(map(str.isupper, token))
    return (
        min(uppercase_count, 1)
        if token.isupper() or not any(map(str.isupper, token[1:]))
        else len(token)
    )


def _match_dates(password: str) -> Iterator[Segment]:
    for digit in re.finditer("[0-9](?=[-./_0-9]{3})", password):
        start = digit.start()
        if _STANDALONE_YEAR.match(password, start):
            yield Segment("date", start, start + 4, log10(_YEAR_SEARCH_SPACE))
        for end in range(start + 6, min(start + 10, len(password)) + 1):
            if _DATE.fullmatch(password, start, end):
                separator_choices = 1 if password[start:end].isdigit() else 4
                yield Segment(
                    "date",
                    start,
                    end,
                    log10(365 * _YEAR_SEARCH_SPACE * separator_choices),
                )


def _match_keyboard_walks(
    password: str, num_keys: int, adjacency: dict[tuple[str, str], tuple[int, int]]
) -> Iterator[Segment]:
    """Yield runs of adjacent keys. The cost covers the starting key, length, initial direction and each turn."""
    steps = list(map(adjacency.get, pairwise(password)))
    for start in (
        start
        for start, (first, second) in enumerate(pairwise(steps))
        if first and second
    ):
        turns, direction = 0, None
        for end, step in enumerate(
            steps[start : start + _MAX_PATTERN_LENGTH], start + 2
        ):
            if not step:
                break
            turns = turns + (step != direction)
            direction = step
            if end - start >= _MIN_PATTERN_LENGTH:
                guesses = (
                    num_keys / 2 * (end - start) * len(_NEIGHBOUR_OFFSETS) ** turns
                )
                yield Segment(
                    "walk",
                    start,
                    end,
                    log10(guesses)
                    + _capitalization_bits(password[start:end]) * log10(2),
                )
