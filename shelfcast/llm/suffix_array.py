"""Suffix array construction and vectorized longest-match search over word ids.

`SENTINEL` terminates each text. It never matches anything, including itself, so matches cannot span texts.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from shelfcast.llm.batches import concat_ranges, find_run_offsets

SENTINEL = 0


def build_suffix_array(words: np.ndarray) -> np.ndarray:
    """Return all non-sentinel positions, sorted by suffix. The last word must be `SENTINEL`.

    Uses prefix doubling: each pass sorts the remaining ties by a prefix twice as long.
    """
    order = np.argsort(words)
    n_sentinels = np.count_nonzero(words == SENTINEL)
    rank = np.empty(len(words), np.int64)
    rank[order[:n_sentinels]] = np.arange(n_sentinels)
    tied = np.arange(n_sentinels, len(words))
    keys, prefix_length = words[order[tied]], 1
    while len(tied):
        run_offsets = find_run_offsets(keys)
        run_lengths = np.diff(run_offsets)
        rank[order[tied]] = np.repeat(tied[run_offsets[:-1]], run_lengths)
        tied = tied[np.repeat(run_lengths > 1, run_lengths)]
        suffixes = order[tied]
        keys = rank[suffixes] * len(words) + rank[suffixes + prefix_length]
        key_order = np.argsort(keys)
        order[tied], keys, prefix_length = (
            suffixes[key_order],
            keys[key_order],
            2 * prefix_length,
        )
    return order[n_sentinels:]


class Matches(NamedTuple):
    """The longest match at each indexed position: its length (``lengths``) and start in the query (``sources``).

    ``windows`` has one column per query position with a qualifying match, and four rows: the query
    position, its minimum match length, and the low and high bounds of the matching suffix array range.
    """

    lengths: np.ndarray
    sources: np.ndarray
    windows: np.ndarray


def find_longest_matches(
    words: np.ndarray,
    suffixes: np.ndarray,
    query: np.ndarray,
    starts: np.ndarray,
    min_lengths: np.ndarray,
) -> Matches:
    """Search for the suffixes of ``query`` at ``starts``. A match from ``i`` needs at least ``min_lengths[i]`` words.

    The search is vectorized: each query suffix tracks a suffix array range, which binary search narrows
    one word at a time. Suffixes with a common prefix share a range, and only the first records its
    matches. This avoids enumerating pairs of occurrences when a passage repeats on both sides.
    """
    low = np.zeros_like(starts)
    high = np.full_like(starts, len(suffixes))
    lengths, sources = np.zeros((2, len(words)), np.int64)
    windows, depth = [np.empty((4, 0), np.int64)], 0
    while len(starts):
        new_low, new_high = _narrow_ranges(
            words[depth:],
            suffixes,
            query[starts + depth],
            low,
            high,
            is_whole=not depth,
        )
        qualifying = np.flatnonzero(depth >= min_lengths[starts])
        at_minimum = qualifying[depth == min_lengths[starts[qualifying]]]
        windows.append(
            np.stack(
                [
                    starts[at_minimum],
                    np.full_like(at_minimum, depth),
                    low[at_minimum],
                    high[at_minimum],
                ]
            )
        )
        distinct = qualifying[np.unique(low[qualifying], return_index=True)[1]]
        # A range that does not shrink is recorded later, at a greater depth.
        shrinking = distinct[
            new_high[distinct] - new_low[distinct] < high[distinct] - low[distinct]
        ]
        matched = suffixes[
            concat_ranges(low[shrinking], high[shrinking] - low[shrinking])
        ]
        lengths[matched], sources[matched] = depth, np.repeat(
            starts[shrinking], high[shrinking] - low[shrinking]
        )
        is_active = new_low < new_high
        starts = starts[is_active]
        low = new_low[is_active]
        high = new_high[is_active]
        depth = depth + 1
    return Matches(lengths, sources, np.concatenate(windows, axis=1))


def _narrow_ranges(
    words: np.ndarray,
    suffixes: np.ndarray,
    targets: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
    is_whole: bool,
) -> tuple[np.ndarray, np.ndarray]:
    """Narrow each range to the suffixes that continue with its target word.

    If ``is_whole``, every range covers the full array, so each word id is looked up only once.
    """
    if is_whole:
        word_ids = np.arange(targets.max() + 2)
        offsets = _lower_bound(
            words,
            suffixes,
            word_ids,
            np.zeros_like(word_ids),
            np.full_like(word_ids, len(suffixes)),
        )
        return offsets[targets], offsets[targets + 1]
    new_low = _lower_bound(words, suffixes, targets, low, high)
    is_found = (new_low < high) & (targets != SENTINEL)
    is_found[is_found] = words[suffixes[new_low[is_found]]] == targets[is_found]
    return new_low, _lower_bound(
        words, suffixes, targets + 1, new_low, np.where(is_found, high, new_low)
    )


def _lower_bound(
    words: np.ndarray,
    suffixes: np.ndarray,
    targets: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
) -> np.ndarray:
    """Binary search each suffix array range for the first index whose word is not less than the target."""
    low, high = low.copy(), high.copy()
    active = np.flatnonzero(low < high)
    while len(active):
        middle = (low[active] + high[active]) // 2
        is_below = words[suffixes[middle]] < targets[active]
        low[active[is_below]] = middle[is_below] + 1
        high[active[~is_below]] = middle[~is_below]
        active = active[low[active] < high[active]]
    return low
