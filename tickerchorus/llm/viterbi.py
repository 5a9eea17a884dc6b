"""Viterbi segmentation of words into vocabulary pieces, reusing computation across common prefixes."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import partial
from operator import add

# SentencePiece scores an unknown character as the minimum piece score minus this penalty.
UNKNOWN_PENALTY = 10.0
STEP_CACHE_SIZE = 1_000_000

# (piece, negative path offset of its start node, transition scores keyed by previous piece)
Arc = tuple[str, int, Mapping[str, float]]


class BoundedCache(dict):
    """A dict that computes and caches missing values, and evicts all entries when full."""

    def __init__(self, compute: Callable, max_size: int = 300_000):
        super().__init__()
        self._compute, self._limit = compute, max_size

    def __missing__(self, key):
        if len(self) >= self._limit:
            self.clear()
        value = self[key] = self._compute(key)
        return value


class Segmenter:
    """Viterbi search over the pieces in ``scores``. Out-of-vocabulary characters become single-character pieces.

    For a unigram model, a path's score is the sum of its pieces' log-probabilities. For BPE (``merges=True``), the
    scores are merge ranks, and summing them would not reproduce the segmentation used in training. Instead, a
    transition scores 0 if running BPE on two adjacent pieces reproduces them, and negative infinity otherwise.
    This leaves exactly one valid path, which matches greedy BPE.
    """

    def __init__(self, scores: Mapping[str, float], merges: bool):
        self._scores = scores
        self._unknown = min(scores.values()) - UNKNOWN_PENALTY
        self._prefixes = {
            piece[:length] for piece in scores for length in range(len(piece))
        }
        self._endings = BoundedCache(self._pieces_ending)
        self._step = self._merge_step if merges else self._unigram_step
        self._arcs = BoundedCache(self._arc)

    def segment(self, words: Iterable[str]) -> Iterator[tuple[str, list[str]]]:
        """Yield ``(word, pieces)`` for each word, in sorted order.

        Sorted order is a depth-first traversal of the words' trie. ``path`` holds one node per character from the
        root: its forward score, best last piece and partial-match context. Advancing to the next word discards only
        the nodes after the common prefix, so each trie node is scored once.
        """
        if (
            sum(len(transitions) for _, _, transitions in self._arcs.values())
            > STEP_CACHE_SIZE
        ):
            self._arcs.clear()
            self._endings.clear()
        suffix_cache, neg_inf = self._endings, -math.inf
        path, prev_word = [(0.0, "", "")], ""
        for word in sorted(words):
            prefix_len = 0
            for word_char, prev_word_char in zip(word, prev_word):
                if word_char != prev_word_char:
                    break
                prefix_len += 1
            del path[prefix_len + 1 :]
            context = path[-1][2]
            for character in word[prefix_len:]:
                context, arcs = suffix_cache[context + character]
                best_score, best_piece = neg_inf, character
                for piece, offset, transitions in arcs:
                    score, prev_piece, _ = path[offset]
                    score += transitions[prev_piece]
                    if score > best_score:
                        best_score, best_piece = score, piece
                        if score == 0.0:
                            break
                path.append((best_score, best_piece, context))
            pieces, depth = [], len(word)
            while depth:
                pieces.append(piece := path[depth][1])
                depth -= len(piece)
            yield word, pieces[::-1]
            prev_word = word

    def _pieces_ending(self, text: str) -> tuple[str, list[Arc]]:
        """Return the longest suffix that is a proper prefix of a piece, and arcs for the pieces ``text`` ends with."""
        suffixes = [text[start:] for start in range(len(text) + 1)]
        context = next(suffix for suffix in suffixes if suffix in self._prefixes)
        return context, [
            self._arcs[suffix]
            for suffix in suffixes
            if suffix in self._scores or len(suffix) == 1
        ]

    def _arc(self, piece: str) -> Arc:
        return piece, -len(piece), BoundedCache(partial(self._step, piece))

    def _unigram_step(self, piece: str, _prev_piece: str) -> float:
        return self._scores.get(piece, self._unknown)

    def _merge_step(self, piece: str, prev_piece: str) -> float:
        """Return 0 if greedy BPE (best pair first, leftmost on ties) reproduces both pieces, otherwise ``-inf``."""
        get_rank, neg_inf = self._scores.get, -math.inf
        symbols = list(prev_piece + piece)
        ranks = [get_rank(pair, neg_inf) for pair in map(add, symbols, symbols[1:])]
        while ranks and (best_rank := max(ranks)) > neg_inf:
            index = ranks.index(best_rank)
            symbols[index] += symbols.pop(index + 1)
            del ranks[index]
            if index:
                ranks[index - 1] = get_rank(
                    symbols[index - 1] + symbols[index], neg_inf
                )
            if index < len(ranks):
                ranks[index] = get_rank(symbols[index] + symbols[index + 1], neg_inf)
        return (
            0.0
            if symbols == ([prev_piece, piece] if prev_piece else [piece])
            else neg_inf
        )
