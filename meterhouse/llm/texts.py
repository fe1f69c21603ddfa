"""Shared helpers for text operators: memory-bounded Arrow UDFs and vectorized word and character processing."""

import os
import unicodedata
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

from meterhouse.operators.joins import unique_column_name

# Limit the input a task processes at once, since intermediate arrays use tens of bytes per character.
SLICE_BYTES = 1024**2

# Maps each histogram character class to its Unicode general categories, given in full or by first letter.
_CATEGORIES = {
    "lower": ("Ll",),
    "upper": ("Lu", "Lt"),
    "uncased": ("L", "M"),
    "digit": ("N",),
    "space": ("Z",),
    "punctuation": ("P",),
    "symbol": ("S",),
    "control": ("C",),
}
CHARACTER_CLASSES = tuple(_CATEGORIES)

# Unicode classifies these as punctuation, but in prose they are markup or noise.
_MARKUP_CHARACTERS = "#%&*/@\\_"

# Leading and trailing punctuation to strip when normalizing words.
_EDGE_PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~¡«»¿–—‘’“”„…"


def vocabulary_file(name: str, folder: str | None = None) -> str:
    """Return the path to a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"]) / name)


def sanitize_text(col_name: str) -> Column:
    """Replace nulls with the empty string and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(col_name), lit(""))


def slice_by_bytes(
    batch: pa.Array | pa.RecordBatch, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array | pa.RecordBatch]:
    """Yield consecutive slices of at most ``max_bytes`` bytes. An oversized row gets its own slice."""
    if batch.nbytes > max_bytes and len(batch) > 1:
        midpoint = len(batch) // 2
        yield from slice_by_bytes(batch.slice(0, midpoint), max_bytes)
        yield from slice_by_bytes(batch.slice(midpoint), max_bytes)
    elif len(batch):
        yield batch


def release_memory() -> None:
    """Release unused Arrow memory to the OS, so reused workers do not hold their peak allocation across jobs."""
    pa.default_memory_pool().release_unused()


def apply_arrow_udf(
    make_batch_fn: Callable[[], Callable[..., pa.Array]],
    return_type: str,
    *inputs: Column | str,
) -> Column:
    """Compute a column with an Arrow UDF that processes rows in slices of bounded size.

    Each task calls ``make_batch_fn`` once. The returned function takes one Arrow array per input column and
    returns an array of ``return_type``.
    """

    @arrow_udf(return_type)
    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batch_fn = make_batch_fn()
        for batch in batches:
            for chunk in slice_by_bytes(batch):
                yield batch_fn(*chunk.flatten())
            release_memory()

    # Mark the UDF nondeterministic so Spark does not evaluate it again for filters that reference the column.
    return compute.asNondeterministic()(F.struct(*inputs))


def flatten_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing existing columns with the same names."""
    temp_col = unique_column_name("_fields", df)
    with_struct = df.withColumn(temp_col, struct)
    field_names = with_struct.schema[temp_col].dataType.names
    return with_struct.drop(*field_names).select("*", f"{temp_col}.*").drop(temp_col)


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_list_array(values: pa.Array | np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Split values into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


class Words:
    """A batch of texts split on ASCII whitespace into a flat, ordered array of words.

    ``codes`` holds each word's index in the batch's ``vocabulary``, so string operations run once per distinct
    word. ``rows`` holds the index of each word's source text, and ``counts`` the number of words in each text.
    """

    def __init__(self, texts: pa.Array):
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten()
        is_nonempty = pc.not_equal(pc.binary_length(words), 0)
        self.spellings = words.filter(is_nonempty)
        self.rows = pc.list_parent_indices(word_lists).filter(is_nonempty).to_numpy()
        self.counts = np.bincount(self.rows, minlength=len(texts))
        encoded = self.spellings.dictionary_encode()
        self.vocabulary = encoded.dictionary
        self.codes = encoded.indices.to_numpy()

    def plain_vocabulary(self) -> pa.Array:
        """Return the vocabulary lowercased and trimmed of punctuation. Entries may become empty or duplicated."""
        return pc.utf8_trim(pc.utf8_lower(self.vocabulary), _EDGE_PUNCTUATION)

    def window_starts(self, window_size: int) -> np.ndarray:
        """Return the start index of every window of ``window_size`` words that lies within a single text."""
        n_windows = max(0, len(self.rows) - window_size + 1)
        return np.flatnonzero(self.rows[:n_windows] == self.rows[window_size - 1 :])

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word integer or boolean values for each text."""
        return np.bincount(self.rows, values, len(self.counts)).astype(np.int64)


def count_character_classes(texts: pa.Array) -> np.ndarray:
    """Count each text's code points in each of the ``CHARACTER_CLASSES``."""
    code_points = np.frombuffer(
        "".join(texts.to_pylist()).encode("utf-32-le"), np.uint32
    )
    code_point_counts = np.bincount(code_points)
    class_lookup = np.zeros(len(code_point_counts), np.uint8)
    for code_point in np.flatnonzero(code_point_counts):
        class_lookup[code_point] = _classify_character(chr(code_point))
    n_classes = len(CHARACTER_CLASSES)
    flat_indices = (
        np.repeat(np.arange(len(texts)) * n_classes, pc.utf8_length(texts).to_numpy())
        + class_lookup[code_points]
    )
    return np.bincount(flat_indices, minlength=len(texts) * n_classes).reshape(
        -1, n_classes
    )


def _classify_character(character: str) -> int:
    category = (
        "Z" if character.isspace() else "S" if character in _MARKUP_CHARACTERS else None
    )
    category = category or unicodedata.category(character)
    return next(
        index
        for index, prefixes in enumerate(_CATEGORIES.values())
        if category.startswith(prefixes)
    )
