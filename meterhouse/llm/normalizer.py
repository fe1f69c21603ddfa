"""SentencePiece text normalisation that tracks the source offset of each normalised byte."""

import re
from collections.abc import Sequence

import numpy as np

from meterhouse.llm.texts import concat_ranges

SPACE_MARK = "▁".encode()

# Maps a rule's source offset to (bytes consumed, replacement offset, replacement length). Replacement offsets index
# into a buffer containing the character map's replacements followed by the source.
Rules = dict[int, tuple[int, int, int]]


class CharacterMap:
    """Precompiled model rules: a double-array trie of source bytes whose leaves point to null-terminated replacements."""

    def __init__(self, compiled_map: bytes):
        trie_bytes = int.from_bytes(compiled_map[:4], "little")
        units = np.frombuffer(compiled_map[4 : 4 + trie_bytes], "<u4").astype(np.int64)
        # Unpack the bit fields of each trie unit.
        self._labels = units & 0x800000FF
        self._has_leaf = (units & 0x100) != 0
        self._children = (units >> 10) << ((units & 0x200) >> 6)
        self._values = units & 0x7FFFFFFF
        self.replacements = compiled_map[4 + trie_bytes :]
        self._zeros = np.flatnonzero(np.frombuffer(self.replacements, np.uint8) == 0)

    def longest_rules(self, source: np.ndarray) -> Rules:
        """Return the longest matching rule, if any, starting at each character.

        The trie traversal is vectorised over all start positions and advances one byte per iteration.
        """
        rules = {}
        if not len(self._labels):
            return rules
        starts = np.flatnonzero(_is_char_start(source))
        nodes = np.full(len(starts), self._children[0])
        padded = np.append(source, 0)
        depth = 0
        while len(starts):
            byte = padded[starts + depth]
            nodes, depth = nodes ^ byte, depth + 1
            is_match = (self._labels[nodes] == byte) & (byte != 0)
            starts, nodes = starts[is_match], nodes[is_match]
            is_terminal = self._has_leaf[nodes]
            nodes = nodes ^ self._children[nodes]
            offsets = self._values[nodes[is_terminal]]
            lengths = self._zeros[np.searchsorted(self._zeros, offsets)] - offsets
            for start, offset, length in zip(
                starts[is_terminal].tolist(), offsets.tolist(), lengths.tolist()
            ):
                rules[start] = (depth, offset, length)
        return rules


class Normalizer:
    """Applies a character map and a model's whitespace settings. ``symbols`` are never rewritten."""

    def __init__(
        self,
        compiled_map: bytes,
        symbols: Sequence[bytes],
        add_space: bool,
        space_goes_last: bool,
        squeeze_spaces: bool,
        mark_spaces: bool,
    ):
        self._map = CharacterMap(compiled_map)
        symbol_pattern = b"|".join(
            map(re.escape, sorted(symbols, key=len, reverse=True))
        )
        self._symbols = (
            re.compile(b"(?=(" + symbol_pattern + b"))") if symbols else None
        )
        self._space = SPACE_MARK if mark_spaces else b" "
        self._add_space = add_space
        self._space_goes_last = space_goes_last
        self._squeeze_spaces = squeeze_spaces

    def normalize(self, source: bytes) -> tuple[bytes, np.ndarray]:
        """Return the normalised bytes and their source offsets, including a final end offset."""
        buffer = self._map.replacements + source
        rules = self._rules(source)
        start = (
            _skip_leading_spaces(source, rules, buffer) if self._squeeze_spaces else 0
        )
        if start == len(source):
            return b"", np.zeros(1, np.int64)
        text, source_offsets = _apply_rules(source, rules, buffer)
        if self._squeeze_spaces:
            keep_mask = ~_find_redundant_spaces(text, source_offsets)
            text = text[keep_mask]
            source_offsets = source_offsets[keep_mask]

        space = self._space
        source_offsets = np.append(
            np.repeat(source_offsets, np.where(text == ord(" "), len(space), 1)),
            len(source),
        )
        normalized = text.tobytes().replace(b" ", space)
        if self._add_space and not self._space_goes_last:
            normalized = space + normalized
            source_offsets = np.concatenate([[start] * len(space), source_offsets])
        if self._squeeze_spaces:
            normalized = normalized.decode().rstrip(space.decode()).encode()
            source_offsets = source_offsets[: len(normalized) + 1]
        if self._add_space and self._space_goes_last:
            normalized = normalized + space
            source_offsets = np.concatenate(
                [source_offsets, [source_offsets[-1]] * len(space)]
            )
        return normalized, source_offsets

    def _rules(self, source: bytes) -> Rules:
        """Return the matching character map rules, plus an identity rule for each symbol occurrence."""
        rules = self._map.longest_rules(np.frombuffer(source, np.uint8))
        for match in self._symbols.finditer(source) if self._symbols else ():
            rules[match.start()] = (
                len(match[1]),
                len(self._map.replacements) + match.start(),
                len(match[1]),
            )
        return rules


def _skip_leading_spaces(source: bytes, rules: Rules, buffer: bytes) -> int:
    """Return the offset of the first character that does not normalise to exactly one space."""
    start = 0
    while start < len(source):
        match_length, offset, length = rules.get(
            start, (1, len(buffer) - len(source) + start, 1)
        )
        if buffer[offset : offset + length] != b" ":
            break
        start += match_length
    return start


def _apply_rules(
    source: bytes, rules: Rules, buffer: bytes
) -> tuple[np.ndarray, np.ndarray]:
    """Apply the rules from left to right. All bytes of a character or replacement share one source offset."""
    text = np.frombuffer(source, np.uint8)
    positions = np.arange(len(source))
    source_offsets = (
        positions
        if source.isascii()
        else np.maximum.accumulate(positions * _is_char_start(text))
    )
    if not rules:
        return text, source_offsets

    buffer_offsets = len(buffer) - len(source) + positions
    lengths = np.ones(len(source), np.int64)
    consumed = 0
    for start, (match_length, offset, length) in sorted(rules.items()):
        if start >= consumed:
            consumed = start + match_length
            lengths[start:consumed] = 0
            buffer_offsets[start], lengths[start] = offset, length
    return np.frombuffer(buffer, np.uint8)[
        concat_ranges(buffer_offsets, lengths)
    ], np.repeat(source_offsets, lengths)


def _is_char_start(text: np.ndarray) -> np.ndarray:
    return (text & 0xC0) != 0x80


def _find_redundant_spaces(text: np.ndarray, source_offsets: np.ndarray) -> np.ndarray:
    """Return a mask of leading spaces and spaces that continue a run started by an earlier rule's output."""
    is_space = text == ord(" ")
    positions = np.arange(len(text))
    run_start = np.minimum(
        np.maximum.accumulate(np.where(is_space, 0, positions + 1)), positions
    )
    return is_space & ((run_start == 0) | (source_offsets != source_offsets[run_start]))
