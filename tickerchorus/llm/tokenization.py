"""Encode text to SentencePiece token IDs and decode IDs back to text, without a shuffle."""

from __future__ import annotations

import codecs
import os
from functools import cached_property
from itertools import filterfalse
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tickerchorus.llm import batches
from tickerchorus.llm.frames import map_slices, map_texts, with_struct_fields
from tickerchorus.llm.viterbi import BoundedCache, Segmenter

DEFAULT_MODEL = "piece_bpe_32k.model"
WORD_BOUNDARY_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
# Bytes of text per slice (its uncached words share one trie), and words cached per task across slices.
TRIE_BYTES = 2 << 20
WORD_CACHE_SIZE = 500_000

_PAIR_BITS = 20


def encode(documents: DataFrame, model_path: str | None = None) -> DataFrame:
    """Add ``token_ids`` and a ``round_trip`` flag indicating whether they decode to exactly the original text.

    The model file is read on the driver and defaults to ``DEFAULT_MODEL`` in the ``TOKENIZER_DIR`` directory.
    No BOS or EOS token is added. The round trip fails if the model's normalization is lossy, or if the text
    contains the word boundary marker U+2581, which every SentencePiece model treats as a space.

    Null text is treated as empty and has no tokens. Rows are encoded independently. Existing columns are preserved
    unless they share a name with an output column. Empty input returns an empty DataFrame.
    """
    return_type = "struct<token_ids: array<int>, round_trip: boolean>"
    return with_struct_fields(
        documents,
        map_texts(_PieceModel(model_path).encode, return_type, slice_bytes=TRIE_BYTES),
    )


def decode(df: DataFrame, model_path: str | None = None) -> DataFrame:
    """Add or replace ``text``, decoded from ``token_ids``.

    A null array is treated as empty. Control tokens are skipped. Unknown, null and out-of-range IDs, as well as
    invalid UTF-8 bytes, decode to U+FFFD.
    """
    ids = F.coalesce(F.col("token_ids").cast("array<long>"), F.array())
    return df.withColumn(
        "text",
        map_slices(_PieceModel(model_path).decode, "string", ids, pc.list_value_length),
    )


def _hash_bigrams(code_points: np.ndarray) -> np.ndarray:
    return batches.hash_ngrams(code_points, 2) >> np.uint64(64 - _PAIR_BITS)


class _PieceModel:
    """Encoder and decoder for a SentencePiece vocabulary. The library is only used for loading and normalization."""

    def __init__(self, path: str | None):
        path = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL))
        self._model = model = SentencePieceProcessor(model_proto=path.read_bytes())
        self._ids, self._byte_ids, surfaces = {}, {}, []
        for token_id in range(len(model)):
            piece = model.id_to_piece(token_id)
            if model.is_byte(token_id):
                self._byte_ids[int(piece[1:-1], 16)] = token_id
                surfaces.append(bytes.fromhex(piece[3:-1]))
            elif model.is_control(token_id) or model.is_unused(token_id):
                surfaces.append(b"")
            elif model.is_unknown(token_id):
                surfaces.append("\N{REPLACEMENT CHARACTER}".encode())
            else:
                self._ids[piece] = token_id
                surfaces.append(piece.replace(WORD_BOUNDARY_MARKER, " ").encode())
        self._surfaces = pa.array(surfaces, pa.binary())
        self._added_prefix = (
            b" " if model.normalize("a").startswith(WORD_BOUNDARY_MARKER) else b""
        )
        self._joinable = np.zeros(1 << _PAIR_BITS, bool)
        code_points, offsets = batches.to_code_points(list(self._ids))
        self._joinable[np.delete(_hash_bigrams(code_points), offsets[1:-1] - 1)] = True
        self._known: dict[str, bytes] = {}

    @cached_property
    def _segmenter(self) -> Segmenter:
        scores = {
            piece: self._model.get_score(token_id)
            for piece, token_id in self._ids.items()
        }
        # Infer the model type: BPE merge ranks are integers, unigram log-probabilities are not.
        return Segmenter(
            scores, merges=all(score.is_integer() for score in scores.values())
        )

    @cached_property
    def _packed_ids(self) -> BoundedCache:
        def pack_piece_ids(piece: str) -> bytes:
            if piece in self._ids or not self._byte_ids:
                return np.int32(self._ids.get(piece, self._model.unk_id())).tobytes()
            return np.int32([self._byte_ids[byte] for byte in piece.encode()]).tobytes()

        return BoundedCache(pack_piece_ids)

    def _marked_words(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Normalize and pre-tokenize texts, returning dictionary-encoded UTF-32 words and per-text word offsets.

        Text is split between any two characters that are never adjacent in a piece, such as before a word boundary
        marker or a comma. Bigram hash collisions only produce longer words and do not affect the token IDs.
        """
        normalized = [
            self._model.normalize(text.decode(errors="replace"))
            for text in texts.to_pylist()
        ]
        code_points, offsets = batches.to_code_points(normalized)
        is_boundary = np.ones(len(code_points) + 1, bool)
        is_boundary[1:-1] = ~self._joinable[_hash_bigrams(code_points)]
        is_boundary[offsets] = True
        starts = np.flatnonzero(is_boundary)
        return batches.to_binary_array(
            code_points.data, 4 * starts
        ).dictionary_encode(), np.searchsorted(starts, offsets)

    def encode(self, texts: pa.Array) -> pa.Array:
        words, word_offsets = self._marked_words(texts)
        unique_words = [
            codecs.utf_32_le_decode(word)[0]
            for word in words.dictionary.to_numpy(zero_copy_only=False)
        ]
        cache = self._known
        get_packed_ids = self._packed_ids.__getitem__
        if len(cache) > WORD_CACHE_SIZE:
            cache.clear()
        for word, pieces in self._segmenter.segment(
            filterfalse(cache.__contains__, unique_words)
        ):
            cache[word] = b"".join(map(get_packed_ids, pieces))
        data, offsets = batches.flatten_bytes(
            pa.array(map(cache.get, unique_words), pa.large_binary()).take(
                words.indices
            )
        )
        ids = batches.to_list_array(
            np.frombuffer(data, np.int32), np.diff(offsets[word_offsets]) // 4
        )
        round_trip = pc.equal(self.decode(ids).cast(texts.type), texts)
        return pa.StructArray.from_arrays(
            [ids, round_trip], ["token_ids", "round_trip"]
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where(
            (ids >= 0) & (ids < len(self._surfaces)), ids, self._model.unk_id()
        )
        pieces = batches.to_list_array(
            self._surfaces.take(ids), pc.list_value_length(id_lists).to_numpy()
        )
        texts = pc.binary_join(pieces, b"").to_pylist()
        return pa.array(
            [
                text.removeprefix(self._added_prefix).decode(errors="replace")
                for text in texts
            ],
            pa.string(),
        )
