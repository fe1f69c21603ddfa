"""Tokenise and chunk documents, then pack the chunks into training sequences using best-fit bin packing."""

import json
import math
import string
from collections import defaultdict
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    collect_list,
    desc,
    expr,
    lit,
    pmod,
    struct,
    transform,
    xxhash64,
)
from tokenizers import Tokenizer

from meterhouse.llm.texts import (
    SLICE_BYTES,
    slice_by_bytes,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    release_memory,
    sanitize_text,
)
from meterhouse.operators.joins import unique_column_name
from meterhouse.session import materialize_as_table

SEQUENCE_LENGTH = 2048

# Words are deduplicated before tokenisation within text slices of this size.
_SHARED_TEXT_BYTES = 48 * 1024**2
_WORDS_PER_CALL = 256
_ID_BYTES = 4

# Lookup tables for UTF-8 byte classes. Non-ASCII whitespace can only start with one of the four listed lead bytes.
_BYTES = np.arange(256)
_IS_WHITESPACE = np.isin(_BYTES, list(b" \n"))
_IS_PUNCTUATION = np.isin(_BYTES, list(b",."))
_IS_LETTER = np.isin(_BYTES, list(string.ascii_letters.encode()))
_IS_VISIBLE = (_BYTES > 0x20) & ~np.isin(_BYTES, [0xC2, 0xE1, 0xE2, 0xE3])


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    key: str = "doc_id",
    text: str = "text",
    capacity: int = SEQUENCE_LENGTH,
    end_id: int = 0,
) -> DataFrame:
    """Tokenise each text with byte-level BPE, append ``end_id``, and split into chunks of up to ``capacity`` tokens.

    Returns ``key``, ``piece`` (zero-based chunk index), ``start`` (token offset in the document), ``length``, and
    ``ids`` as little-endian uint32 values; other columns are dropped. Only a document's first chunk can be
    shorter than ``capacity``. A null or empty text produces one chunk containing only ``end_id``.
    """
    tokenizer_json = Path(tokenizer_path).read_text("utf-8")
    _require_byte_level(json.loads(tokenizer_json))

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tokenizer = _WordTokenizer(tokenizer_json)
        for batch in batches:
            for rows in slice_by_bytes(batch, _SHARED_TEXT_BYTES):
                row_offset = 0
                for ids, doc_offsets in tokenizer.encode(rows.column(1)):
                    doc_lengths = np.diff(doc_offsets) + 1
                    keys = rows.column(0).slice(row_offset, len(doc_lengths))
                    row_offset = row_offset + len(doc_lengths)
                    yield _build_chunk_batch(
                        key,
                        keys,
                        np.insert(ids, doc_offsets[1:], end_id),
                        doc_lengths,
                        capacity,
                    )
                release_memory()

    schema_df = docs.selectExpr(
        f"`{key}`", "0 AS piece", "0L AS start", "0L AS length", "X'' AS ids"
    )
    return docs.select(key, sanitize_text(text).alias(text)).mapInArrow(
        tokenize_partition, schema_df.schema
    )


def _build_chunk_batch(
    key: str, keys: pa.Array, ids: np.ndarray, doc_lengths: np.ndarray, capacity: int
) -> pa.RecordBatch:
    chunk_counts = -(-doc_lengths // capacity)
    doc_index = np.repeat(np.arange(len(doc_lengths)), chunk_counts)
    chunk_index = concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
    end = (
        doc_lengths[doc_index] - (chunk_counts[doc_index] - 1 - chunk_index) * capacity
    )
    start = np.maximum(end - capacity, 0)
    byte_offsets = (lengths_to_offsets(end - start) * _ID_BYTES).astype(np.int32)
    binary_ids = pa.Array.from_buffers(
        pa.binary(),
        len(chunk_index),
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids)],
    )
    columns = {
        "piece": chunk_index.astype(np.int32),
        "start": start,
        "length": end - start,
        "ids": binary_ids,
    }
    return pa.record_batch({key: keys.take(doc_index), **columns})


def _require_byte_level(config: dict) -> None:
    pre_tokenizer = config["pre_tokenizer"] or {}
    splits_on_words = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
    )
    spans_words = any(
        set(token["content"]) & set(" \n,.") or token["lstrip"] or token["rstrip"]
        for token in config["added_tokens"]
    )
    if config["normalizer"] or spans_words or not splits_on_words:
        raise ValueError(
            "Packing needs a byte-level tokenizer that neither normalises text nor joins words."
        )


class _WordTokenizer:
    """Encodes each distinct word only once, producing the same token ids as encoding the full texts.

    A byte-level tokenizer always starts a new token at the last whitespace before a visible character, and at
    punctuation after a letter, so the spans between these boundaries can be tokenised independently.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        # Regular vocabulary tokens use one character per byte.
        byte_lengths = {
            token_id: len(token)
            for token, token_id in self._tokenizer.get_vocab().items()
        }
        added_tokens = {
            token_id: token.content.encode()
            for token_id, token in self._tokenizer.get_added_tokens_decoder().items()
        }
        byte_lengths |= {
            token_id: len(token) for token_id, token in added_tokens.items()
        }
        self._widths = np.array(
            [
                byte_lengths.get(token_id, 0)
                for token_id in range(max(byte_lengths) + 1)
            ],
            np.int32,
        )
        # Added tokens are extracted first, so whitespace before one is treated as trailing whitespace.
        self._opens_word = _IS_VISIBLE & ~np.isin(
            _BYTES, [token[0] for token in added_tokens.values()]
        )

    def encode(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the concatenated token ids and text boundary offsets for each slice of ``texts``."""
        ids_by_word, word_indices, text_offsets = self._encode_distinct(texts)
        start = 0
        for text_slice in slice_by_bytes(texts):
            slice_offsets = text_offsets[start : start + len(text_slice) + 1]
            start = start + len(text_slice)
            token_ids = ids_by_word.take(
                word_indices[slice_offsets[0] : slice_offsets[-1]]
            )
            yield token_ids.values.to_numpy(), token_ids.offsets.to_numpy()[
                slice_offsets - slice_offsets[0]
            ]

    def _encode_distinct(
        self, texts: pa.Array
    ) -> tuple[pa.ListArray, pa.Array, np.ndarray]:
        """Return token ids per distinct word, each word's dictionary index, and the index of each text's first word."""
        words, text_offsets = _split_words(texts, self._opens_word)
        words = words.dictionary_encode()
        release_memory()
        ids = [np.empty(0, "<u4")]
        token_counts = [np.empty(0, np.int32)]
        for start in range(0, len(words.dictionary), _WORDS_PER_CALL):
            word_batch = words.dictionary.slice(start, _WORDS_PER_CALL)
            word_list = word_batch.to_numpy(zero_copy_only=False).tolist()
            (encoding,) = self._tokenizer.encode_batch_fast(
                [word_list], is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoding.ids, "<u4"))
            token_offsets = np.searchsorted(
                lengths_to_offsets(self._widths[ids[-1]]),
                lengths_to_offsets(pc.binary_length(word_batch).to_numpy()),
            )
            token_counts.append(np.diff(token_offsets).astype(np.int32))
        return (
            to_list_array(pa.array(np.concatenate(ids)), np.concatenate(token_counts)),
            words.indices,
            text_offsets,
        )


def _split_words(
    texts: pa.Array, can_start_word: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Split texts at guaranteed token boundaries. Return the words (zero-copy) and each text's first word index."""
    texts = texts.cast(pa.string())
    _, offsets_buffer, data_buffer = texts.buffers()
    text_starts = np.frombuffer(
        offsets_buffer, np.int32, len(texts) + 1, 4 * texts.offset
    )
    data = np.frombuffer(data_buffer, np.uint8)
    end = int(text_starts[-1])
    boundaries = []
    for start in range(text_starts[0], end, SLICE_BYTES):
        stop = min(start + SLICE_BYTES, end)
        is_boundary = _IS_WHITESPACE[data[start:stop]]
        next_bytes = data[start + 1 : stop + 1]
        is_boundary[: len(next_bytes)] &= can_start_word[next_bytes]
        # Trailing whitespace is not a boundary, regardless of how the next text starts.
        is_boundary[
            text_starts[(text_starts > start) & (text_starts <= stop)] - start - 1
        ] = False
        punctuation_offsets = np.flatnonzero(_IS_PUNCTUATION[data[start:stop]])
        is_boundary[punctuation_offsets] = _IS_LETTER[
            data[start + punctuation_offsets - 1]
        ]
        is_boundary[
            text_starts[(text_starts >= start) & (text_starts < stop)] - start
        ] = True
        boundaries.append((start + np.flatnonzero(is_boundary)).astype(np.int32))
    boundaries = np.concatenate([*boundaries, text_starts[-1:]])
    words = pa.Array.from_buffers(
        pa.string(), len(boundaries) - 1, [None, pa.py_buffer(boundaries), data_buffer]
    )
    return words, np.searchsorted(boundaries, text_starts)


class BestFitPacker:
    """Online best-fit bin packing with at most ``open_bins`` open bins (Csirik and Johnson, 2001).

    Bit ``n`` of a bitset is set if an open bin has exactly ``n`` free slots, so the best fit is the lowest set bit
    at or above the item's length. If a new bin would exceed the limit, the fullest open bin is closed.
    """

    def __init__(self, capacity: int, open_bins: int):
        self._capacity = capacity
        self._may_open = open_bins
        self._bitset = 0
        self._bins_with = defaultdict(list)
        self.bins_used = 0

    def place(self, length: int) -> tuple[int, int]:
        """Assign an item to a bin and return the bin id and the item's offset within it."""
        if not 0 <= length <= self._capacity:
            raise ValueError(
                f"A piece of {length} ids fits no sequence of {self._capacity}."
            )
        if self._bitset >> length:
            bin_id, free_slots = self._take_fullest(length)
        else:
            if not self._may_open and length < self._capacity:
                self._take_fullest(0)
            bin_id = self.bins_used
            free_slots = self._capacity
            self.bins_used += 1
        if free_slots > length:
            self._bins_with[free_slots - length].append(bin_id)
            self._bitset |= 1 << (free_slots - length)
            self._may_open -= 1
        return bin_id, self._capacity - free_slots

    def _take_fullest(self, min_free_slots: int) -> tuple[int, int]:
        candidate_bits = self._bitset >> min_free_slots
        free_slots = (
            min_free_slots + (candidate_bits & -candidate_bits).bit_length() - 1
        )
        bin_id = self._bins_with[free_slots].pop()
        if not self._bins_with[free_slots]:
            self._bitset ^= 1 << free_slots
        self._may_open += 1
        return bin_id, free_slots


def pack_sequences(
    chunks: DataFrame,
    *,
    key: str = "doc_id",
    capacity: int = SEQUENCE_LENGTH,
    open_bins: int = 2048,
    pieces_per_stream: int = 16_384,
) -> DataFrame:
    """Add each chunk's ``sequence_id`` and ``offset``, packing contiguously from 0. A null length counts as 0.

    Chunks are hash-partitioned into streams on ``key`` and ``piece`` to avoid clustering by source or duplicate
    group, and each stream uses its own ``BestFitPacker``. A stream is processed in rounds of about twice
    ``open_bins`` chunks, longest first, so that short chunks arrive while the bins they fit are still open.
    The result is deterministic regardless of input order or partitioning. Drop unneeded columns first:
    every column is materialised once, for the row count, and shuffled once.
    """
    if min(capacity, open_bins, pieces_per_stream) < 1:
        raise ValueError(
            "The capacity, the open bins and the pieces per stream must be positive."
        )
    materialized_df = materialize_as_table(chunks.drop("sequence_id", "offset"))
    num_chunks = max(1, materialized_df.count())
    num_streams = math.ceil(num_chunks / pieces_per_stream)
    num_rounds = math.ceil(num_chunks / num_streams / (2 * open_bins))
    stream_col = unique_column_name("_stream", materialized_df)
    chunk_hash = xxhash64(key, "piece")
    num_partitions = int(
        materialized_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    partitioned_df = materialized_df.withColumn(
        stream_col, pmod(chunk_hash, lit(num_streams))
    ).repartition(num_partitions, stream_col)
    sorted_df = partitioned_df.sortWithinPartitions(
        stream_col,
        pmod(xxhash64(chunk_hash), lit(num_rounds)),
        desc("length"),
        key,
        "piece",
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_stream_id, packer = None, None
        for batch in batches:
            sequence_ids, offsets = [], []
            for stream_id, length in zip(
                batch[stream_col].to_pylist(), batch["length"].to_pylist()
            ):
                if stream_id != current_stream_id:
                    current_stream_id = stream_id
                    packer = BestFitPacker(capacity, open_bins)
                bin_id, offset = packer.place(length or 0)
                sequence_ids.append(bin_id * num_streams + stream_id)
                offsets.append(offset)
            output_batch = batch.drop_columns(stream_col).append_column(
                "sequence_id", pa.array(sequence_ids, pa.int64())
            )
            yield output_batch.append_column("offset", pa.array(offsets, pa.int64()))

    return sorted_df.mapInArrow(
        pack_partition,
        materialized_df.selectExpr("*", "0L AS sequence_id", "0L AS offset").schema,
    )


def assemble_sequences(packed_chunks: DataFrame, *, key: str = "doc_id") -> DataFrame:
    """Return one row per sequence with its concatenated ``ids``, total ``length``, and chunk metadata in ``pieces``."""
    sorted_chunks = array_sort(
        collect_list(struct("offset", "length", key, "piece", "ids"))
    )
    return (
        packed_chunks.groupBy("sequence_id")
        .agg(F.sum("length").alias("length"), sorted_chunks.alias("pieces"))
        .withColumn(
            "ids",
            expr("aggregate(pieces.ids, X'', (so_far, ids) -> concat(so_far, ids))"),
        )
        .withColumn(
            "pieces", transform("pieces", lambda chunk: chunk.dropFields("ids"))
        )
    )
