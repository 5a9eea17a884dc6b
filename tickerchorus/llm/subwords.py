"""A fastText-style classifier over bags of character n-grams (Joulin et al., EACL 2017), implemented in NumPy."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tickerchorus.llm import batches

GRAM_LENGTHS = range(3, 7)
BUCKET_BITS = 20
# Pseudocounts for the class prior, which assumes class 1 is the minority class.
PRIOR_COUNTS = (9, 1)

_CONTRAST = np.float32([-1, 1])
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Whitespace and sentence punctuation delimit words. Symbols such as @, $ and * do not, as they may replace letters.
_DELIMITERS = bytes(range(33)) + b"!\"'(),./:;?[]{}"
_DELIMITERS_TO_SPACES = bytes.maketrans(_DELIMITERS, b" " * len(_DELIMITERS))

NgramBag = tuple[np.ndarray, np.ndarray]


def _hash_subwords(texts: pa.Array) -> tuple[Iterator[np.ndarray], np.ndarray]:
    """Return the hash bucket of the n-gram at each character, per n-gram length, and the offset of each text.

    Words are lowercased, and the surrounding spaces mark word boundaries. Bucket 0 means no n-gram starts there.
    """
    padded = [
        f" {text.translate(_DELIMITERS_TO_SPACES).decode(errors='replace').lower()} "
        for text in texts.to_pylist()
    ]
    codepoints = np.frombuffer(
        "".join([*padded, " " * GRAM_LENGTHS[-1]]).encode("utf-32-le"), np.uint32
    )
    offsets = batches.counts_to_offsets(list(map(len, padded)))

    def iter_buckets_by_length() -> Iterator[np.ndarray]:
        size = offsets[-1]
        is_word_char = codepoints != ord(" ")
        hashes = codepoints[:size] * _HASH_MULTIPLIER
        is_valid = np.ones(size, bool)
        for length in range(2, GRAM_LENGTHS.stop):
            hashes = (
                hashes ^ hashes >> np.uint32(15) ^ codepoints[length - 1 :][:size]
            ) * _HASH_MULTIPLIER
            if length in GRAM_LENGTHS:
                yield (hashes >> np.uint32(32 - BUCKET_BITS)) * is_valid
            is_valid &= is_word_char[length - 1 :][:size]

    return iter_buckets_by_length(), offsets


def build_ngram_bags(texts: pa.Array) -> Iterator[NgramBag]:
    """Yield each text's n-gram hash buckets and their relative frequencies."""
    buckets_by_length, offsets = _hash_subwords(texts)
    for text_buckets in np.split(
        np.stack(list(buckets_by_length)), offsets[1:-1], axis=1
    ):
        buckets, counts = np.unique(text_buckets[text_buckets > 0], return_counts=True)
        yield buckets, (counts / counts.sum()).astype(np.float32)


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters for the classifier.

    An n-gram's embedding stays zero unless it is ``min_lift`` times as frequent in one class as in the other, with
    a G-test statistic of at least ``min_evidence``. Without this feature selection, the model would overfit on the
    many irrelevant n-grams. ``smoothing`` damps the updates for the rarest selected n-grams.
    """

    dimensions: int = 8
    min_evidence: float = 10.83
    min_lift: float = 2.0
    steps: int = 400
    batch_size: int = 512
    rate: float = 4.0
    output_rate: float = 0.001
    momentum: float = 0.9
    smoothing: float = 0.01

    def is_telling(self, doc_freqs: np.ndarray, class_counts: np.ndarray) -> np.ndarray:
        """Return a mask of the n-grams that get an embedding, given per-class document frequencies and class sizes."""
        observed = np.stack([doc_freqs, class_counts - doc_freqs])
        expected = (
            observed.sum(axis=2, keepdims=True)
            * class_counts
            / max(class_counts.sum(), 1)
        )
        ratio = np.divide(
            observed, expected, out=np.ones(observed.shape), where=observed > 0
        )
        g_statistic = 2 * (observed * np.log(ratio)).sum(axis=(0, 2))
        rates = doc_freqs / np.maximum(class_counts, 1)
        return (g_statistic >= self.min_evidence) & (
            rates.max(axis=1) >= self.min_lift * rates.min(axis=1)
        )


@dataclass(frozen=True)
class SubwordClassifier:
    """A softmax classifier that applies ``weights`` and ``bias`` to the mean of a text's n-gram ``embeddings``.

    An out-of-vocabulary misspelling shares most of its n-grams with the original word, so their vectors are similar.
    Only the listed ``buckets`` have a nonzero embedding.
    """

    buckets: np.ndarray
    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    @classmethod
    def fit(
        cls,
        examples: Sequence[NgramBag],
        labels: np.ndarray,
        config: TrainingConfig = TrainingConfig(),
    ) -> SubwordClassifier:
        """Train all parameters jointly on 0/1 labels, minimizing cross-entropy by mini-batch SGD with momentum.

        The few predictive n-grams are a tiny fraction of a long text, so unscaled updates would barely change their
        embeddings. Each embedding's gradient is therefore divided by its n-gram's mean relative frequency.
        """
        rng = np.random.default_rng(0)
        freq_sums = np.zeros(1 << BUCKET_BITS)
        for buckets, freqs in examples:
            freq_sums[buckets] += freqs
        active_buckets = np.flatnonzero(freq_sums)
        bucket_to_row = np.cumsum(freq_sums > 0) - 1
        grad_scales = len(examples) / (freq_sums[active_buckets] + config.smoothing)

        embeddings = np.zeros((len(active_buckets), config.dimensions))
        weights = np.linalg.qr(rng.normal(size=(config.dimensions, 2)))[0]
        bias = np.log(np.bincount(labels, minlength=2) + PRIOR_COUNTS)
        parameters = (embeddings, weights, bias)
        velocities = list(map(np.zeros_like, parameters))
        for step in range(config.steps if len(examples) else 0):
            batch = rng.permutation(len(examples))[: config.batch_size]
            buckets, freqs = map(np.concatenate, zip(*(examples[i] for i in batch)))
            rows = bucket_to_row[buckets]
            bag_ids = np.repeat(
                np.arange(len(batch)), [len(examples[i][0]) for i in batch]
            )
            # A two-class softmax depends only on the difference of its logits, and the mean is linear, so the
            # forward and backward passes need only one scalar per n-gram instead of a vector per occurrence.
            weight_diff = weights @ _CONTRAST
            margins = (
                np.bincount(
                    bag_ids, (embeddings @ weight_diff)[rows] * freqs, len(batch)
                )
                + bias @ _CONTRAST
            )
            errors = (batches.sigmoid(margins) - labels[batch]) / len(batch)
            ngram_grads = np.bincount(
                rows, errors[bag_ids] * freqs, len(active_buckets)
            )
            gradients = (
                np.outer(ngram_grads * grad_scales, weight_diff),
                np.outer(ngram_grads @ embeddings, _CONTRAST) * config.output_rate,
                errors.sum() * _CONTRAST,
            )
            for parameter, velocity, gradient in zip(parameters, velocities, gradients):
                velocity *= config.momentum
                velocity -= config.rate * (1 - step / config.steps) * gradient
                parameter += velocity
        return cls(active_buckets, *parameters)

    def scorer(self) -> Callable[[pa.Array], pa.Array]:
        """Return a function mapping UTF-8 texts to class 1 probabilities. It holds one float per bucket, 4 MB total."""
        margins = np.zeros(1 << BUCKET_BITS, np.float32)
        margins[self.buckets] = self.embeddings @ self.weights @ _CONTRAST
        bias = float(self.bias @ _CONTRAST)

        def score(texts: pa.Array) -> pa.Array:
            buckets_by_length, offsets = _hash_subwords(texts)
            margin_sums, ngram_counts = np.zeros((2, len(texts)))
            for buckets in buckets_by_length:
                margin_sums += np.add.reduceat(
                    margins[buckets], offsets[:-1], dtype=np.float64
                )
                ngram_counts += np.add.reduceat(
                    buckets > 0, offsets[:-1], dtype=np.int32
                )
            return pa.array(
                batches.sigmoid(margin_sums / np.maximum(ngram_counts, 1) + bias)
            )

        return score
