"""Suffix arrays by induced sorting (SA-IS) and permuted longest common prefix (PLCP) arrays.

See Nong, Zhang and Chan, "Linear Suffix Array Construction by Almost Pure Induced-Sorting", and
Kärkkäinen, Manzini and Puglisi, "Permuted Longest-Common-Prefix Array", both 2009.
"""

import numpy as np

from wardline.llm import ragged
from wardline.llm.ragged import Ragged

_EMPTY = -1
# Suffix 0 has no predecessor, so it doubles as a sentinel for slots that a scan should skip.
_IDLE = 0


def build_suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start offsets of a byte array's suffixes, in lexicographic suffix order."""
    return _sort_suffixes(np.append(data.astype(np.uint16) + 1, np.uint16(0)))[1:]


def compute_permuted_lcp(data: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return the LCP length of each suffix and its predecessor in `suffix_array`, in text order.

    If both suffixes are preceded by the same byte, the value is reducible: it is one less than at
    the previous position. Only irreducible positions are compared, eight bytes at a time.
    """
    size = len(data)
    positions = np.arange(size, dtype=np.int32)
    predecessors = np.full(size, size, np.int32)
    predecessors[suffix_array[1:]] = suffix_array[:-1]
    is_reducible = np.zeros(size, bool)
    is_reducible[1:] = (predecessors[1:] == predecessors[:-1] + 1) & (
        data[:-1] == data[predecessors[1:] - 1]
    )

    irreducible = np.flatnonzero(~is_reducible)
    prev_starts = predecessors[irreducible]
    windows = ragged.sliding_uint64_windows(data)
    max_lcp = size - np.maximum(irreducible, prev_starts)
    lcp = np.zeros(len(irreducible), np.int32)
    active = np.flatnonzero(max_lcp > 0)
    while len(active):
        diff_bits = (
            windows[irreducible[active] + lcp[active]]
            ^ windows[prev_starts[active] + lcp[active]]
        )
        lcp[active] += np.bitwise_count((diff_bits - 1) & ~diff_bits) >> 3
        active = active[(diff_bits == 0) & (lcp[active] < max_lcp[active])]

    match_ends = np.zeros(size, np.int32)
    match_ends[irreducible] = irreducible + np.minimum(lcp, max_lcp)
    return np.maximum.accumulate(match_ends) - positions


def _sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array of a string terminated by a unique 0 sentinel."""
    bucket_sizes = np.bincount(symbols)
    if bucket_sizes.max() == 1:
        return np.argsort(symbols).astype(np.int32)
    runs = ragged.from_start_mask(symbols, ragged.run_start_mask(symbols))
    run_symbols = symbols[runs.bounds[:-1]]
    is_s_type = np.repeat(
        np.append(run_symbols[:-1] < run_symbols[1:], True), runs.sizes
    )
    is_lms = is_s_type & ~np.append(True, is_s_type[:-1])
    lms_positions = np.flatnonzero(is_lms)

    lms_by_first_symbol = lms_positions[
        np.argsort(symbols[lms_positions], kind="stable")
    ]
    suffix_array = _induced_sort(symbols, bucket_sizes, is_s_type, lms_by_first_symbol)
    reduced_string = _rank_lms_substrings(
        symbols, lms_positions, suffix_array[is_lms[suffix_array]]
    )
    return _induced_sort(
        symbols, bucket_sizes, is_s_type, lms_positions[_sort_suffixes(reduced_string)]
    )


def _rank_lms_substrings(
    symbols: np.ndarray, lms_positions: np.ndarray, sorted_lms: np.ndarray
) -> np.ndarray:
    """Return the rank of the substring from each leftmost S-type (LMS) position to the next."""
    by_position = np.empty(len(symbols), np.int32)
    by_position[lms_positions] = np.diff(lms_positions, append=lms_positions[-1]) + 1
    lengths = by_position[sorted_lms]
    is_new_rank = ragged.run_start_mask(lengths)
    tied = np.flatnonzero(~is_new_rank)
    current, previous = (
        ragged.gather(symbols, sorted_lms[indices], lengths[tied])
        for indices in (tied, tied - 1)
    )
    is_new_rank[tied] = Ragged(
        current.values != previous.values, current.bounds
    ).reduce(np.logical_or)
    by_position[sorted_lms] = np.cumsum(is_new_rank) - 1
    return by_position[lms_positions]


def _induced_sort(
    symbols: np.ndarray,
    bucket_sizes: np.ndarray,
    is_s_type: np.ndarray,
    lms_suffixes: np.ndarray,
) -> np.ndarray:
    """Induce the suffix order from `lms_suffixes`: L-type left to right, then S-type in reverse."""
    bucket_ends = np.cumsum(bucket_sizes)
    s_type_counts = np.bincount(symbols[is_s_type], minlength=len(bucket_sizes))
    slot_counts = np.column_stack([bucket_sizes - s_type_counts, s_type_counts]).ravel()
    is_s_slot = np.repeat(np.tile([False, True], len(bucket_sizes)), slot_counts)

    suffix_array = np.where(is_s_slot, np.int32(_IDLE), np.int32(_EMPTY))
    _append_to_buckets(
        suffix_array, bucket_ends - s_type_counts, symbols[lms_suffixes], lms_suffixes
    )
    _scan(
        suffix_array,
        bucket_ends - bucket_sizes,
        symbols,
        np.append(False, ~is_s_type[:-1]),
    )
    np.putmask(suffix_array[1:], is_s_slot[1:], _EMPTY)
    _scan(
        suffix_array[::-1],
        len(symbols) - bucket_ends,
        symbols,
        np.append(False, is_s_type[:-1]),
    )
    return suffix_array


def _scan(
    suffix_array: np.ndarray,
    bucket_heads: np.ndarray,
    symbols: np.ndarray,
    induce_mask: np.ndarray,
) -> None:
    """Scan `suffix_array`, adding the predecessor of each suffix in `induce_mask` to its bucket.

    All slots before the next empty one are final, so they are processed as one batch.
    """
    cursor, lookahead = 0, 1
    while cursor < len(suffix_array):
        window = suffix_array[cursor : cursor + lookahead]
        min_idx = window.argmin()
        batch = window[:min_idx] if window[min_idx] == _EMPTY else window
        cursor = cursor + len(batch)
        lookahead = 2 * len(batch) + 1024
        induced = batch[induce_mask.take(batch)] - 1
        buckets = symbols.take(induced)
        bucket_order = buckets.argsort(kind="stable")
        _append_to_buckets(
            suffix_array,
            bucket_heads,
            buckets.take(bucket_order),
            induced.take(bucket_order),
        )


def _append_to_buckets(
    suffix_array: np.ndarray,
    bucket_heads: np.ndarray,
    buckets: np.ndarray,
    suffixes: np.ndarray,
) -> None:
    """Append suffixes to their buckets and advance `bucket_heads`. `buckets` must be ascending."""
    indices = np.arange(len(buckets))
    is_bucket_start = ragged.run_start_mask(buckets)
    slots = (
        bucket_heads.take(buckets)
        + indices
        - np.maximum.accumulate(indices * is_bucket_start)
    )
    suffix_array[slots] = suffixes
    bucket_heads.put(buckets, slots + 1)
