"""Test that deobfuscation decodes the minimum-cost path. All obfuscated spellings are synthetic."""

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from shelfcast.llm import deobfuscation
from shelfcast.llm.deobfuscation import (
    DROP,
    IMPOSSIBLE,
    NUM_STATES,
    NUM_SYMBOLS,
    update_trigram_counts,
    deobfuscate,
    compute_trigram_costs,
    viterbi,
)

SENTENCES = [
    "what a silly goose you are",
    "the little turnip is a fool!",
    "call 555-0100 at 10.30",
    "a well-kept book",
]


@pytest.fixture(scope="module")
def costs():
    counts = np.zeros(NUM_STATES * NUM_SYMBOLS, np.int64)
    update_trigram_counts(counts, pa.array(SENTENCES))
    return compute_trigram_costs(counts)


@pytest.mark.parametrize(
    ("written", "meant"),
    [
        ("what a 5i11y g00$3 you are", "what a silly goose you are"),
        ("the little t u r n i p is", "the little turnip is"),
        ("the little t  u  r   n  i  p is", "the little turnip is"),
        *(
            (f"the little t{'u' * repeats}rnip is", "the little turnip is")
            for repeats in (3, 4, 200, 300)
        ),
        ("the little T.U.R.N.1.P is", "the little turnip is"),
        ("what a siiilllly gooooose you", "what a silly goose you"),
        ("the l!ttle tur\u200bnip is", "the little turnip is"),
        *zip(SENTENCES, SENTENCES),
    ],
)
def test_restores_obfuscated_text_and_preserves_plain_text(costs, written, meant):
    texts = pa.array([None, written, "", "日本 🙂", written])
    assert deobfuscate(texts, costs).to_pylist() == ["", meant, "", "日本 🙂", meant]


def test_long_spans_use_few_viterbi_steps_and_match_fully_batched_decoding(
    costs, monkeypatch
):
    rng = random.Random(15)
    hex_dump = "".join(
        rng.choice("abcdef") + rng.choice("0123456789") for _ in range(1500)
    )
    spaced_text = " ".join("".join(rng.choices(["turn1p", "g0ose", "fo0l"], k=300)))
    texts = pa.array(
        [
            hex_dump,
            "a 5illy goose",
            spaced_text,
            f"a fo{'o' * 3000}l",
            hex_dump[:255],
            hex_dump[:257],
        ]
    )
    step_counts = []

    def viterbi_spy(symbols, channel_costs, lengths, *args):
        step_counts.append(lengths.max(initial=0))
        return viterbi(symbols, channel_costs, lengths, *args)

    monkeypatch.setattr(deobfuscation, "viterbi", viterbi_spy)
    restored = deobfuscate(texts, costs)
    monkeypatch.setattr(deobfuscation, "IN_STEP_PLACES", 10**6)
    assert restored == deobfuscate(texts, costs) and restored[3].as_py() == "a fool"
    assert step_counts[0] <= 320 < 3000 <= step_counts[1]


def test_viterbi_matches_brute_force():
    rng = np.random.default_rng(12)
    costs = rng.integers(0, 100, NUM_STATES * NUM_SYMBOLS).astype(np.int16)
    lengths = np.array(random.Random(12).choices(range(3, 9), k=40))
    ends = lengths.cumsum()
    initial_states = rng.integers(0, NUM_STATES, len(lengths))
    symbols = rng.integers(0, 3, (ends[-1], 4))
    channel_costs = rng.integers(0, 60, (ends[-1], 4))
    channel_costs[:, 1:][rng.random((ends[-1], 3)) < 0.4] = IMPOSSIBLE
    channel_costs[ends - 1, 1:] = channel_costs[ends - 2, 1:] = IMPOSSIBLE
    best_paths = viterbi(symbols, channel_costs, lengths, initial_states, costs)

    def compute_path_cost(state: int, positions: range, path) -> int:
        total = 0
        for position, candidate in zip(positions, path):
            total += channel_costs[position, candidate]
            if candidate != DROP:
                trigram = state * NUM_SYMBOLS + symbols[position, candidate]
                total = total + costs[trigram]
                state = trigram % NUM_STATES
        return total

    for state, positions in zip(initial_states, map(range, ends - lengths, ends)):
        paths = itertools.product(
            *(
                np.flatnonzero(channel_costs[position] != IMPOSSIBLE)
                for position in positions
            )
        )
        assert compute_path_cost(state, positions, best_paths[positions]) == min(
            compute_path_cost(state, positions, path) for path in paths
        )


def test_single_span_and_batched_decoding_break_ties_identically():
    rng = np.random.default_rng(13)
    costs = rng.integers(0, 2, NUM_STATES * NUM_SYMBOLS).astype(np.int16)
    lengths = rng.integers(3, 600, 30)
    ends = lengths.cumsum()
    initial_states = rng.integers(0, NUM_STATES, len(lengths))
    symbols = rng.integers(0, 4, (ends[-1], 4))
    channel_costs = rng.integers(0, 2, (ends[-1], 4))
    channel_costs[ends - 1, 1:] = channel_costs[ends - 2, 1:] = IMPOSSIBLE
    lattice = symbols, channel_costs, lengths, initial_states, costs
    assert (deobfuscation.decode_best_paths(*lattice) == viterbi(*lattice)).all()


def get_candidate_decodings(word: str, position: int) -> list[tuple[str, int]]:
    """Return the (decoding, cost) candidates for one character in a word of letters, digits and dots."""
    char, deletions = word[position], []
    if position and char == word[position - 1]:
        is_third_or_later = position > 1 and char == word[position - 2]
        matches_next = char == word[position + 1 : position + 2]
        deletions.append(("", 10 if is_third_or_later else 20 if matches_next else 60))
    substitutions = deobfuscation.CHAR_SUBSTITUTIONS.get(char, "")
    return [
        (char, 0),
        *deletions,
        *((letter, 10) for letter in substitutions),
        *[("", 40)] * (char == "."),
    ]


def test_restored_words_are_minimum_cost_decodings(costs):
    def compute_model_cost(word: str) -> int:
        symbols = [
            0,
            0,
            *(int(deobfuscation.SYMBOL_OF[ord(char)]) for char in word),
            0,
            0,
        ]
        return sum(
            int(costs[a * NUM_STATES + b * NUM_SYMBOLS + c])
            for a, b, c in zip(symbols, symbols[1:], symbols[2:])
        )

    rng = random.Random(14)
    fragments = ["go", "oo", "se", "s1", "ll", "0o", "tu.rn", "1p", "55"]
    words = ["f" + "".join(rng.choices(fragments, k=3)) for _ in range(100)]
    for word, restored in zip(words, deobfuscate(pa.array(words), costs).to_pylist()):
        paths = itertools.product(
            *(get_candidate_decodings(word, position) for position in range(len(word)))
        )
        decodings = (
            ("".join(letters), sum(channel_costs))
            for letters, channel_costs in (zip(*path) for path in paths)
        )
        scored_decodings = [
            (channel_cost + compute_model_cost(decoded), decoded)
            for decoded, channel_cost in decodings
        ]
        assert (min(scored_decodings)[0], restored) in scored_decodings
