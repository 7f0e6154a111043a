"""Normalize leetspeak, spaced-out letters and repeated letters using noisy-channel decoding.

Each input character has a few candidates: keep it, substitute a letter for it, or drop it.
Viterbi search finds the lowest-cost path through that lattice under the channel model and a
character trigram model of the corpus. Costs are integers, in tenths of a nat.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.batches import (
    lengths_to_offsets,
    map_texts,
    find_run_offsets,
    iter_text_slices,
    valid_utf8_text,
)

# Maps each leetspeak character to the letters it may represent.
CHAR_SUBSTITUTIONS = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "i",
    "|": "li",
    "+": "t",
    "(": "c",
}
# These are treated as punctuation at the end of a word.
WORD_INTERNAL_CHARS = "!|+("
# Separators inserted between letters to obfuscate a word.
FILLER_CHARS = ".-_*~/\N{SOFT HYPHEN}\N{ZERO WIDTH SPACE}"

KEEP, FIRST_LETTER, SECOND_LETTER, DROP = range(4)
STAND_IN_COST, FILLER_COST = 10, 40
# A doubled letter is probably intentional, whereas a longer run may well represent a single letter.
DOUBLING_COST = 60
STRETCHING_COST = 20
FURTHER_REPEAT_COST = 10
# Gaps between three or more isolated characters are probably letter spacing, so dropping them is free.
# Keeping one is penalized, except at either end of the run, which may be a one-letter word.
KEEP_SPACING_COST = 40
IMPOSSIBLE = -1

# The model's alphabet: whitespace, every other ASCII character except A-Z, and shared buckets for the rest.
NUM_SYMBOLS = 128
NUM_STATES = NUM_SYMBOLS**2
# The weights of the trigram, bigram, unigram and uniform estimates.
INTERPOLATION_WEIGHTS = 0.97, 0.027, 0.0027, 0.0003
# Padding with two newlines on each side gives every text the same initial and final state.
TEXT_PADDING = "\n\n"

# Segments up to this length are decoded as a vectorized batch. Longer ones, such as hex dumps, are faster individually.
IN_STEP_PLACES = 256

LETTER, STAND_IN, INNER_ONLY, FILLER = 1, 2, 4, 8


def _build_character_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build lookup tables from code point to symbol, character class flags and (for ASCII) substitute letters."""
    points = np.arange(1 << 16, dtype=np.uint32)
    ascii_points = [
        ord(character)
        for character in string.ascii_lowercase + string.digits + string.punctuation
    ]
    symbols = len(ascii_points) + 1 + points % (NUM_SYMBOLS - len(ascii_points) - 1)
    symbols[ascii_points] = 1 + np.arange(len(ascii_points))
    symbols[np.char.isspace(points.view("U1"))] = 0
    flags = np.char.isalpha(points.view("U1")) * np.uint8(LETTER)
    for characters, flag in (
        (CHAR_SUBSTITUTIONS, STAND_IN),
        (WORD_INTERNAL_CHARS, INNER_ONLY),
        (FILLER_CHARS, FILLER),
    ):
        flags[[ord(character) for character in characters]] |= flag
    letters = np.zeros((128, 2), np.uint32)
    for character, substitutes in CHAR_SUBSTITUTIONS.items():
        letters[ord(character), : len(substitutes)] = [
            ord(letter) for letter in substitutes
        ]
    return symbols.astype(np.uint8), flags, letters


SYMBOL_OF, KINDS_OF, LETTERS_OF = _build_character_tables()


def fit_character_model(docs: DataFrame) -> np.ndarray:
    """Fit a character trigram model on ``text`` and return the cost of each symbol given the previous two.

    Tasks accumulate counts in a fixed-size array, so the model size is independent of the corpus size.
    """

    def count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(NUM_STATES * NUM_SYMBOLS, np.int64)
        for batch in batches:
            update_trigram_counts(counts, batch["text"])
        observed = np.flatnonzero(counts)
        yield pa.record_batch({"trigram": observed, "times": counts[observed]})

    partial_counts = map_texts(
        docs.select(valid_utf8_text()), count_trigrams, "trigram long, times long"
    )
    totals = (
        partial_counts.groupBy("trigram").agg(F.sum("times").alias("times")).toArrow()
    )
    return compute_trigram_costs(
        np.bincount(
            totals["trigram"].to_numpy(),
            totals["times"].to_numpy(),
            NUM_STATES * NUM_SYMBOLS,
        )
    )


def update_trigram_counts(counts: np.ndarray, texts: pa.Array) -> None:
    """Add the trigrams in ``texts`` to ``counts`` in place."""
    for chunk in iter_text_slices(texts):
        symbols = SYMBOL_OF.take(_to_code_points(chunk)[0], mode="clip").astype(
            np.int32
        )
        np.add.at(
            counts,
            symbols[:-2] * NUM_STATES + symbols[1:-1] * NUM_SYMBOLS + symbols[2:],
            1,
        )


def compute_trigram_costs(counts: np.ndarray) -> np.ndarray:
    """Compute interpolated costs from trigram counts. Unseen contexts use only the lower-order estimates."""
    counts = counts.reshape(NUM_SYMBOLS, NUM_SYMBOLS, NUM_SYMBOLS).astype(np.float32)
    counts_by_order = (
        counts,
        counts.sum(axis=0),
        counts.sum(axis=(0, 1)),
        np.ones(NUM_SYMBOLS, np.float32),
    )
    estimates = (
        ngram_counts / np.maximum(1, ngram_counts.sum(axis=-1, keepdims=True))
        for ngram_counts in counts_by_order
    )
    probabilities = sum(
        weight * estimate for weight, estimate in zip(INTERPOLATION_WEIGHTS, estimates)
    )
    return np.round(-10 * np.log(probabilities)).astype(np.int16).ravel()


def deobfuscate(texts: pa.Array, costs: np.ndarray) -> pa.Array:
    """Return the most likely decoding of each text, lowercased and with repeated spaces collapsed. Nulls become empty."""
    points, offsets = _to_code_points(texts)
    is_space = points == ord(" ")
    points, offsets = _delete_positions(
        points, offsets, 1 + np.flatnonzero(is_space[1:] & is_space[:-1])
    )
    positions, channel_costs, lengths = _build_lattice(points)
    candidates = np.column_stack(
        [
            points[positions],
            LETTERS_OF.take(points[positions], axis=0, mode="clip"),
            points[positions],
        ]
    )
    choices = decode_best_paths(
        SYMBOL_OF.take(candidates, mode="clip"),
        channel_costs,
        lengths,
        _get_initial_states(points, positions, lengths),
        costs,
    )
    points[positions] = candidates[np.arange(len(positions)), choices]
    points, offsets = _delete_positions(points, offsets, positions[choices == DROP])
    decoded = points.tobytes().decode("utf-32-le")
    text_offsets = offsets.tolist()
    return pa.array(
        [
            decoded[start + len(TEXT_PADDING) : stop]
            for start, stop in zip(text_offsets, text_offsets[1:])
        ],
        pa.string(),
    )


def _delete_positions(
    points: np.ndarray, offsets: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.delete(points, positions), offsets - np.searchsorted(positions, offsets)


def _to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the lowercased texts as one code point array, padded before each text and at the end, and their offsets."""
    lowercased = pc.utf8_lower(texts.fill_null("")).to_pylist()
    points = np.frombuffer(
        TEXT_PADDING.join(["", *lowercased, ""]).encode("utf-32-le"), "<u4"
    )
    return points, lengths_to_offsets(
        [len(TEXT_PADDING) + len(text) for text in lowercased]
    )


def _get_initial_states(
    points: np.ndarray, positions: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    segment_starts = positions[lengths_to_offsets(lengths)[:-1]]
    second_last, last = (
        SYMBOL_OF.take(points[segment_starts - lag], mode="clip").astype(np.int64)
        for lag in (2, 1)
    )
    return second_last * NUM_SYMBOLS + last


def _build_lattice(points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find the ambiguous segments and return their positions, per-candidate channel costs and lengths.

    After two unambiguous characters, all paths converge to the same state. A segment ends there
    and can be decoded independently without changing the result.
    """
    flags = KINDS_OF.take(points, mode="clip")
    is_letter = (flags & LETTER) > 0
    in_word = (flags & (LETTER | STAND_IN)) > 0
    in_word &= ((flags & INNER_ONLY) == 0) | np.roll(
        in_word & ((flags & INNER_ONLY) == 0), -1
    )
    is_isolated = in_word & ~np.roll(in_word, 1) & ~np.roll(in_word, -1)
    is_filler = ((flags & FILLER) > 0) & np.roll(in_word, 1) & np.roll(in_word, -1)
    is_spacing = (
        (is_filler | (points == ord(" ")))
        & np.roll(is_isolated, 1)
        & np.roll(is_isolated, -1)
    )

    # Runs with no letters are numbers or decorative symbols, so leave them unchanged.
    run_offsets = find_run_offsets(in_word | is_filler | is_spacing)
    run_has_letter = np.repeat(
        np.logical_or.reduceat(is_letter, run_offsets[:-1]), np.diff(run_offsets)
    )
    is_repeat = run_has_letter & in_word & (points == np.roll(points, 1))
    is_substitution, is_filler, is_spacing = (
        run_has_letter & in_word & ~is_letter,
        run_has_letter & is_filler,
        run_has_letter & is_spacing,
    )

    is_ambiguous = is_repeat | is_substitution | is_filler | is_spacing
    follows_ambiguous = np.roll(is_ambiguous, 1) | np.roll(is_ambiguous, 2)
    positions = np.flatnonzero(is_ambiguous | follows_ambiguous)
    channel_costs = np.zeros((len(positions), 4), np.int16)
    has_substitute = is_substitution[positions, None] & (
        LETTERS_OF.take(points[positions], axis=0, mode="clip") > 0
    )
    channel_costs[:, [FIRST_LETTER, SECOND_LETTER]] = np.where(
        has_substitute, STAND_IN_COST, IMPOSSIBLE
    )
    prev_spacing, curr_spacing, next_spacing = (
        is_spacing.take(positions + offset, mode="clip") for offset in (-2, 0, 2)
    )
    is_spaced_out = curr_spacing & (prev_spacing | next_spacing)
    is_gap = curr_spacing | is_filler[positions]
    channel_costs[:, KEEP] = (
        prev_spacing & curr_spacing & next_spacing
    ) * KEEP_SPACING_COST
    prev_repeat, curr_repeat, next_repeat = (
        is_repeat.take(positions + offset, mode="clip") for offset in (-1, 0, 1)
    )
    channel_costs[:, DROP] = np.select(
        [
            prev_repeat & curr_repeat,
            curr_repeat & next_repeat,
            curr_repeat,
            is_spaced_out,
            is_gap,
        ],
        [FURTHER_REPEAT_COST, STRETCHING_COST, DOUBLING_COST, 0, FILLER_COST],
        IMPOSSIBLE,
    )
    return (
        positions,
        channel_costs,
        np.diff(
            np.append(np.flatnonzero(~follows_ambiguous[positions]), len(positions))
        ),
    )


def decode_best_paths(
    symbols: np.ndarray,
    channel_costs: np.ndarray,
    lengths: np.ndarray,
    initial_states: np.ndarray,
    costs: np.ndarray,
) -> np.ndarray:
    """Return the same result as `viterbi`, but decode long segments individually so they do not stall the batch."""
    is_short = lengths <= IN_STEP_PLACES
    offsets = lengths_to_offsets(lengths)
    choices = np.empty(len(channel_costs), np.int64)
    short_mask = np.repeat(is_short, lengths)
    choices[short_mask] = viterbi(
        symbols[short_mask],
        channel_costs[short_mask],
        lengths[is_short],
        initial_states[is_short],
        costs,
    )
    for segment in np.flatnonzero(~is_short):
        span = slice(*offsets[segment : segment + 2])
        choices[span] = _viterbi_single(
            symbols[span], channel_costs[span], int(initial_states[segment]), costs
        )
    return choices


def _viterbi_single(
    symbols: np.ndarray,
    channel_costs: np.ndarray,
    initial_state: int,
    costs: np.ndarray,
) -> list[int]:
    """Decode one segment, breaking ties like `viterbi`. Paths are linked lists of (last candidate, previous path)."""
    paths = {initial_state: (0, None)}
    get_trigram_cost = costs.item
    for position in range(len(channel_costs)):
        candidates = list(
            enumerate(zip(symbols[position].tolist(), channel_costs[position].tolist()))
        )
        next_paths = {}
        for state in sorted(paths):
            path_cost, path = paths[state]
            for candidate, (symbol, channel_cost) in candidates:
                if channel_cost != IMPOSSIBLE:
                    trigram = state * NUM_SYMBOLS + symbol
                    next_state, step_cost = (
                        (state, channel_cost)
                        if candidate == DROP
                        else (
                            trigram % NUM_STATES,
                            channel_cost + get_trigram_cost(trigram),
                        )
                    )
                    if (
                        next_state not in next_paths
                        or path_cost + step_cost < next_paths[next_state][0]
                    ):
                        next_paths[next_state] = path_cost + step_cost, (
                            candidate,
                            path,
                        )
        paths = next_paths
    ((_, path),), choices = paths.values(), []
    while path:
        candidate, path = path
        choices.append(candidate)
    return choices[::-1]


def viterbi(
    symbols: np.ndarray,
    channel_costs: np.ndarray,
    lengths: np.ndarray,
    initial_states: np.ndarray,
    costs: np.ndarray,
) -> np.ndarray:
    """Return the best candidate at each position, decoding all segments as one vectorized batch.

    ``symbols`` and ``channel_costs`` have one row per position and one column per candidate. A state is
    the last two symbols emitted, and each segment keeps the lowest-cost path to every reachable state.
    """
    longest_first = np.argsort(-lengths, kind="stable")
    starts = lengths_to_offsets(lengths)[longest_first]
    active_counts = len(lengths) - np.cumsum(np.bincount(lengths))
    segment = np.arange(len(lengths))
    state = initial_states[longest_first]
    path_cost = np.zeros(len(lengths), np.int64)
    backpointers = []
    for step, num_active in enumerate(active_counts[:-1]):
        position = starts[segment[: np.searchsorted(segment, num_active)]] + step
        path, candidate = np.nonzero(channel_costs[position] != IMPOSSIBLE)
        position = position[path]
        segment = segment[path]
        state = state[path]
        is_emitted = candidate != DROP
        trigram = state * NUM_SYMBOLS + symbols[position, candidate]
        path_cost = (
            path_cost[path]
            + channel_costs[position, candidate]
            + is_emitted * costs[trigram]
        )
        state = np.where(is_emitted, trigram % NUM_STATES, state)
        state_key = segment * NUM_STATES + state
        order = np.lexsort((path_cost, state_key))
        best = order[find_run_offsets(state_key[order])[:-1]]
        segment = segment[best]
        state = state[best]
        path_cost = path_cost[best]
        backpointers.append((path[best], candidate[best]))

    # Backtrack. Segments that end at a step are last in that step's arrays and have one path each.
    choices = np.empty(len(channel_costs), np.int64)
    paths = np.empty(0, np.int64)
    for step in reversed(range(len(backpointers))):
        prev_paths, candidates = backpointers[step]
        paths = np.append(
            paths,
            np.arange(
                len(prev_paths) - active_counts[step] + len(paths), len(prev_paths)
            ),
        )
        choices[starts[: len(paths)] + step] = candidates[paths]
        paths = prev_paths[paths]
    return choices
