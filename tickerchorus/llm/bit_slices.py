"""Bit-sliced Hamming distance checks on 64-bit fingerprints, with 64 comparisons per machine word."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from tickerchorus.llm import batches

LANES = 64
EARLY_EXIT_INTERVAL = 8
BLOCKS_PER_BATCH = 1 << 14
_ALL_LANES_MASK = np.uint64(2**64 - 1)


def find_hamming_pairs(
    fingerprints: np.ndarray, starts: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Find the rows ``i`` and ``j``, with ``starts[i] <= j < i``, that differ in at most ``radius`` bits.

    Each row probes the 64-row blocks that overlap its range. Pairs are yielded in batches of bounded size.
    """
    planes = _to_bit_planes(fingerprints)
    row_indices = np.arange(len(fingerprints))
    block_counts = np.where(
        row_indices > starts, (row_indices - 1) // LANES - starts // LANES + 1, 0
    )
    for batch in batches.slice_by_weight(block_counts, BLOCKS_PER_BATCH):
        probes = np.repeat(row_indices[batch], block_counts[batch])
        blocks = batches.concatenated_ranges(
            starts[batch] // LANES, block_counts[batch]
        )
        range_masks = _lane_mask_from(
            starts[probes] - LANES * blocks
        ) & ~_lane_mask_from(probes - LANES * blocks)
        matched_indices, match_masks = _match_within_radius(
            fingerprints[probes], planes, blocks, range_masks, radius
        )
        match, lane = np.nonzero(_unpack_bits(match_masks))
        yield probes[matched_indices[match]], LANES * blocks[
            matched_indices[match]
        ] + lane


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(words.astype("<u8").view(np.uint8), bitorder="little").reshape(
        -1, 64
    )


def _to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose fingerprints into bit planes: word ``[p, k]`` holds bit ``p`` of the 64 fingerprints in block ``k``."""
    bits = _unpack_bits(np.pad(fingerprints, (0, -len(fingerprints) % LANES)))
    return np.ascontiguousarray(np.packbits(bits.T, axis=1, bitorder="little")).view(
        "<u8"
    )


def _lane_mask_from(lane: np.ndarray) -> np.ndarray:
    return np.where(
        lane < LANES,
        _ALL_LANES_MASK << np.clip(lane, 0, LANES - 1).astype(np.uint64),
        np.uint64(0),
    )


def _match_within_radius(
    probes: np.ndarray,
    planes: np.ndarray,
    blocks: np.ndarray,
    active_lanes: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of probes with a match among their block's ``active_lanes``, and masks of the matching lanes.

    Each lane has a bit-sliced counter, initialized to overflow as soon as the distance exceeds ``radius``. A
    carry-save adder accumulates two planes at a time. A block is pruned once all of its lanes have overflowed.
    """
    counter_width = max(radius.bit_length(), 1)
    initial_count = 2**counter_width - 1 - radius
    counter = [
        np.full(
            len(probes), _ALL_LANES_MASK if initial_count >> bit & 1 else 0, np.uint64
        )
        for bit in range(counter_width)
    ]
    probe_indices = np.arange(len(probes))
    for plane in range(0, 64, 2):
        first_diff, second_diff = (
            planes[p][blocks] ^ -(probes >> np.uint64(p) & np.uint64(1))
            for p in (plane, plane + 1)
        )
        partial_sum = first_diff ^ second_diff
        carry = first_diff & second_diff | partial_sum & counter[0]
        counter[0] ^= partial_sum
        for bit in range(1, counter_width):
            counter[bit], carry = counter[bit] ^ carry, counter[bit] & carry
        active_lanes = active_lanes & ~carry
        if (plane + 2) % EARLY_EXIT_INTERVAL == 0:
            remaining = np.flatnonzero(active_lanes)
            probe_indices, probes, blocks, active_lanes = (
                column[remaining]
                for column in (probe_indices, probes, blocks, active_lanes)
            )
            counter = [bits[remaining] for bits in counter]
            if not len(remaining):
                break
    return probe_indices, active_lanes
