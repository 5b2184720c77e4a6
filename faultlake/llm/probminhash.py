"""Weighted word shingles, their probability Jaccard similarity, and signatures that estimate it.

The similarity is defined in Moulton and Jiang, "Maximally Consistent Sampling and the Jaccard Index
of Probability Distributions" (2018); without repeated shingles it reduces to the standard Jaccard
index. The signatures follow Ertl, "ProbMinHash" (2020).
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from faultlake.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    mix64,
    window_hashes,
    split_words,
)

# The low bits of a random draw select the register; the remaining bits give the inter-arrival time.
_REGISTER_BITS = 24


def build_shingle_bags(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return each text's sorted shingle hashes, using ``shingle_size`` lower-cased words each.

    Repeated shingles are retained, so a shingle's count is its weight. A text that is empty or
    shorter than ``shingle_size`` words produces a single shingle.
    """
    words = split_words(pc.utf8_lower(texts))
    word_bytes = words.distinct.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64)[
        words.ids
    ]
    shingles = window_hashes(hashes, shingle_size)
    offsets = lengths_to_offsets(
        np.bincount(words.owners, minlength=len(texts))
    ).tolist()
    return [
        (
            np.sort(shingles[start : end - shingle_size + 1])
            if end - start >= shingle_size
            else np.array(
                [xxhash.xxh3_64_intdigest(hashes[start:end].tobytes())], np.uint64
            )
        )
        for start, end in zip(offsets, offsets[1:], strict=False)
    ]


def compute_signatures(
    bags: list[np.ndarray], n_registers: int, seed: int
) -> np.ndarray:
    """Compute each bag's ProbMinHash signature: the first shingle to arrive in each register.

    A shingle's arrivals follow a Poisson process with its weight as the rate, and each goes to a
    random register, so two bags match in a register with probability equal to their similarity.
    Sampling stops for a shingle once it can no longer improve any register of its bag. This takes
    O(n + m log m) draws for n shingles and m registers.
    """
    value_counts = [np.unique(bag, return_counts=True) for bag in bags]
    shingles, weights = map(np.concatenate, zip(*value_counts, strict=True))
    bag_ids = np.repeat(
        np.arange(len(bags)), [len(distinct) for distinct, _ in value_counts]
    )
    min_times = np.full(len(bags) * n_registers, np.inf)
    signatures = np.zeros(len(bags) * n_registers, np.uint64)
    last_times, n_draws = np.zeros(len(shingles)), 0
    salt = mix64(np.array([seed % 2**64], np.uint64))
    while len(shingles):
        draw_indices = np.arange(
            n_draws, n_draws + max(1, n_draws // 3), dtype=np.uint64
        )
        draws = mix64((draw_indices * GOLDEN_GAMMA + salt)[:, None] + shingles)
        uniform = ((draws >> _REGISTER_BITS).view(np.int64) + 0.5) / 2 ** (
            64 - _REGISTER_BITS
        )
        times = last_times - np.cumsum(np.log(uniform), axis=0) / weights
        registers = (draws & (2**_REGISTER_BITS - 1)).view(
            np.int64
        ) * n_registers >> _REGISTER_BITS
        flat_indices = (bag_ids * n_registers + registers).ravel()
        np.minimum.at(min_times, flat_indices, times.ravel())
        new_minima = np.flatnonzero(times.ravel() == min_times[flat_indices])
        signatures[flat_indices[new_minima]] = shingles[new_minima % len(shingles)]

        active = np.flatnonzero(
            times[-1] < min_times.reshape(-1, n_registers).max(axis=1)[bag_ids]
        )
        shingles = shingles[active]
        weights = weights[active]
        bag_ids = bag_ids[active]
        last_times = times[-1, active]
        n_draws = n_draws + len(draw_indices)
    return signatures.reshape(-1, n_registers)


def probability_jaccard(left: np.ndarray, right: np.ndarray) -> float:
    """Compute the exact probability Jaccard similarity of two bags.

    This is the sum over shared shingles i of 1 / sum_j max(xj / xi, yj / yi). With shingles sorted
    by x / y, the maximum is the y term before i and the x term from i onwards, so cumulative sums
    give every denominator.
    """
    (left_shingles, x), (right_shingles, y) = (
        np.unique(bag, return_counts=True) for bag in (left, right)
    )
    positions = np.minimum(
        np.searchsorted(right_shingles, left_shingles), len(right_shingles) - 1
    )
    is_shared = right_shingles[positions] == left_shingles
    x, y = x[is_shared], y[positions[is_shared]]
    order = np.argsort(x / y, kind="stable")
    x, y = x[order], y[order]
    x_suffix_sum = len(left) - (np.cumsum(x) - x)
    y_prefix_sum = len(right) - y.sum() + (np.cumsum(y) - y)
    return float(np.sum(1 / (x_suffix_sum / x + y_prefix_sum / y)))
