"""Term model inference whose cost scales with the number of terms in a row rather than with model size.

A fitted model's ``transform`` iterates over all of its sparse coefficients for every row. More labelled data
produces more coefficients, so its runtime grows with corpus size times vocabulary size.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.sql import Column
from pyspark.sql import functions as F

_HASHING_TF_SEED = 42


def build_predictor(model: PipelineModel) -> Callable[[Column], Column]:
    """Build a UDF that maps an array of terms to the predicted class index (``winner``) and class ``probabilities``.

    ``model`` is a binary ``HashingTF`` followed by a logistic regression. The helpers are nested so that they
    are serialized with the UDF, and executors do not need this package installed.
    """
    vectorizer, regression = model.stages
    num_features = vectorizer.getNumFeatures()
    weights = np.ascontiguousarray(regression.coefficientMatrix.toArray())
    intercepts = regression.interceptVector.toArray()
    if len(intercepts) == 1:
        # A binomial model only stores coefficients for the log-odds of the second class relative to the first.
        weights, intercepts = np.vstack([np.zeros_like(weights), weights]), np.append(
            0.0, intercepts
        )

    def hash_terms(terms: list[bytes | None]) -> np.ndarray:
        """Return each term's feature index, using 32-bit MurmurHash3 to match ``HashingTF``."""
        lengths = np.array([len(term or b"") for term in terms], np.uint32)
        blocks = np.frombuffer(
            b"".join(
                term + bytes(4 - len(term) % 4) if term else bytes(4) for term in terms
            ),
            "<u4",
        )
        blocks = blocks * 0xCC9E2D51
        blocks = (blocks << 15 | blocks >> 17) * 0x1B873593
        tail_positions = np.cumsum(lengths // 4 + 1, dtype=np.int64) - 1
        hashes = np.full(len(terms), _HASHING_TF_SEED, np.uint32)
        positions = tail_positions - lengths // 4
        pending = np.arange(len(terms))
        while len(pending := pending[positions[pending] < tail_positions[pending]]):
            mixed = hashes[pending] ^ blocks[positions[pending]]
            hashes[pending] = (mixed << 13 | mixed >> 19) * 5 + 0xE6546B64
            positions[pending] += 1
        hashes ^= blocks[tail_positions] ^ lengths
        for shift, factor in ((16, 0x85EBCA6B), (13, 0xC2B2AE35), (16, 1)):
            hashes = (hashes ^ hashes >> shift) * factor
        return (
            np.where(
                [term is None for term in terms],
                _HASHING_TF_SEED,
                hashes.view(np.int32),
            )
            % num_features
        )

    @F.arrow_udf("struct<winner: int, probabilities: array<double>>")
    def predict(term_lists: pa.Array) -> pa.Array:
        num_rows = len(term_lists)
        terms = term_lists.flatten().dictionary_encode(null_encoding="encode")
        feature_indices = hash_terms(
            terms.dictionary.cast(pa.large_binary()).to_pylist()
        )[terms.indices.to_numpy()]
        flat_indices = np.sort(
            np.repeat(np.arange(num_rows), term_lists.value_lengths().to_numpy())
            * num_features
            + feature_indices
        )
        # Features are binary: count each once per row, even if several terms hash to it.
        row_indices, feature_indices = np.divmod(
            flat_indices[np.diff(flat_indices, prepend=-1) > 0], num_features
        )
        margins = (
            np.column_stack(
                [
                    np.bincount(row_indices, coefs[feature_indices], num_rows)
                    for coefs in weights
                ]
            )
            + intercepts
        )
        exp_margins = np.exp(margins - margins.max(1, keepdims=True))
        probs = exp_margins / exp_margins.sum(1, keepdims=True)
        if len(intercepts) == 2:
            probs[:, 1] = 1 - probs[:, 0]
        probabilities = pa.ListArray.from_arrays(
            np.arange(num_rows + 1) * len(intercepts), probs.ravel()
        )
        predictions = pa.array(margins.argmax(1), pa.int32())
        return pa.StructArray.from_arrays(
            [predictions, probabilities], ["winner", "probabilities"]
        )

    return predict
