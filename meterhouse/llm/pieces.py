"""SentencePiece encoding with token offsets into the original text, and decoding.

Both are narrow transformations with no shuffle. The model is read on the driver and shipped in the task closure.
"""

from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from meterhouse.llm.normalizer import Normalizer
from meterhouse.llm.texts import (
    apply_arrow_udf,
    to_list_array,
    lengths_to_offsets,
    to_struct_array,
    sanitize_text,
    flatten_struct,
)


def encode(
    docs: DataFrame, model_path: str, *, text: str = "text", add_end: bool = True
) -> DataFrame:
    """Tokenize each text, adding token ``ids`` and their UTF-8 byte offsets as ``starts`` and ``ends``.

    Normalization runs outside SentencePiece, using longest-prefix matching on the model's precompiled character
    map, to track the source offset of every byte. The model then tokenizes the normalized text, and the token
    boundaries are mapped back to the original. Spans are ordered and contiguous. If one character produces several
    tokens, the last gets the span and the others get empty spans. With ``add_end``, the EOS id is appended with an
    empty span at the end of the text.

    A null or empty text produces only the EOS id. Texts are never truncated.
    """
    settings, tokenizer_proto = _split_model(Path(model_path).read_bytes())
    return_type = "ids array<int>, starts array<int>, ends array<int>"
    return flatten_struct(
        docs,
        apply_arrow_udf(
            lambda: _Encoder(settings, tokenizer_proto, add_end),
            return_type,
            sanitize_text(text),
        ),
    )


def decode(df: DataFrame, model_path: str, *, ids: str = "ids") -> DataFrame:
    """Decode token ids into a ``decoded`` column. Control and null ids are skipped; a null array gives empty text."""
    model_proto = Path(model_path).read_bytes()

    def make_decoder():
        processor = SentencePieceProcessor(model_proto=model_proto)

        def decode_batch(id_lists: pa.Array) -> pa.Array:
            texts = [
                processor.decode(row.values.drop_null().to_numpy().tolist()) or ""
                for row in id_lists
            ]
            return to_struct_array(decoded=pa.array(texts, pa.string()))

        return decode_batch

    return flatten_struct(
        df, apply_arrow_udf(make_decoder, "decoded string", coalesce(ids, array()))
    )


def _split_model(serialized: bytes) -> tuple[dict, bytes]:
    """Split a model into ``Normalizer`` arguments and a serialized tokenizer with normalization disabled."""
    model = ModelProto.FromString(serialized)
    spec = model.normalizer_spec
    settings = {
        "compiled_map": spec.precompiled_charsmap,
        "symbols": [
            piece.piece.encode()
            for piece in model.pieces
            if piece.type == piece.USER_DEFINED
        ],
        "add_space": spec.add_dummy_prefix,
        "space_goes_last": model.trainer_spec.treat_whitespace_as_suffix,
        "squeeze_spaces": spec.remove_extra_whitespaces,
        "mark_spaces": spec.escape_whitespaces,
    }
    spec.name, spec.precompiled_charsmap = "identity", b""
    spec.add_dummy_prefix = spec.remove_extra_whitespaces = False
    tokenizer_model = ModelProto(
        pieces=model.pieces, trainer_spec=model.trainer_spec, normalizer_spec=spec
    )
    return settings, tokenizer_model.SerializeToString()


class _Encoder:
    def __init__(self, settings: dict, tokenizer_proto: bytes, add_end: bool):
        self._normalizer = Normalizer(**settings)
        self._splitter = model = SentencePieceProcessor(model_proto=tokenizer_proto)
        vocab_ids = list(range(model.get_piece_size()))
        self._widths = np.where(
            model.is_byte(vocab_ids),
            1,
            [len(piece.encode()) for piece in model.id_to_piece(vocab_ids)],
        )
        if add_end and model.eos_id() < 0:
            raise ValueError("The model has no end id.")
        self._ending = [model.eos_id()] if add_end else []

    def __call__(self, texts: pa.Array) -> pa.Array:
        encoded = [
            self._encode(source) for source in texts.cast(pa.binary()).to_pylist()
        ]
        lengths = np.array([tokens.shape[1] for tokens in encoded])
        ids, starts, ends = (
            to_list_array(values, lengths) for values in np.concatenate(encoded, axis=1)
        )
        return to_struct_array(ids=ids, starts=starts, ends=ends)

    def _encode(self, source: bytes) -> np.ndarray:
        """Encode one text as a (3, n_tokens) array of token ids, start offsets and end offsets."""
        normalized, source_offsets = self._normalizer.normalize(source)
        ids = np.array(self._splitter.encode(normalized), np.int32)
        byte_lengths = self._widths[ids]
        if (unk_indices := np.flatnonzero(ids == self._splitter.unk_id())).size:
            surface_forms = self._splitter.encode(normalized.decode(), out_type=str)
            byte_lengths[unk_indices] = [
                len(surface_forms[index].encode()) for index in unk_indices
            ]
        boundaries = source_offsets[lengths_to_offsets(byte_lengths)]

        tokens = np.full((3, len(ids) + len(self._ending)), len(source), np.int32)
        tokens[:, : len(ids)] = ids, boundaries[:-1], boundaries[1:]
        tokens[0, len(ids) :] = self._ending
        return tokens
