"""Test suffix array decontamination against a brute-force comparison of all position pairs."""

import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from shelfcast.llm import decontamination
from shelfcast.llm.decontamination import drop_contaminated, with_benchmark_matches
from shelfcast.llm.suffix_array import SENTINEL, build_suffix_array
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    to_sorted_tuples,
    generate_text,
    add_conflicting_columns,
)

ITEM_SCHEMA = "item_id long, text string"


def split_words(text: str | None) -> list[bytes]:
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def brute_force_matches(
    text: str | None, items: list[tuple], window: int
) -> list[tuple]:
    doc_words, matches = split_words(text), []
    for item_id, item_words in (
        (str(item_id), split_words(item_text)) for item_id, item_text in set(items)
    ):
        for doc_start, item_start in np.ndindex(len(doc_words), len(item_words)):
            pairs = list(
                zip(
                    doc_words[doc_start : doc_start + len(item_words)],
                    item_words[item_start:],
                )
            )
            length = next((i for i, (a, b) in enumerate(pairs) if a != b), len(pairs))
            if length >= min(window, len(item_words)) and not (
                doc_start
                and item_start
                and doc_words[doc_start - 1] == item_words[item_start - 1]
            ):
                matches.append((doc_start, length, item_id, item_start))
    return sorted(matches)


def filter_maximal_matches(matches: list[tuple]) -> list[tuple]:
    """Return the first match for each span that is not contained in another span."""
    spans = {(doc_start, doc_start + length) for doc_start, length, _, _ in matches}
    maximal_spans = (
        span
        for span in spans
        if sum(start <= span[0] and span[1] <= end for start, end in spans) == 1
    )
    return sorted(
        min(match for match in matches if match[:2] == (start, end - start))
        for start, end in maximal_spans
    )


@pytest.mark.parametrize("alphabet", [2, 3, 20])
def test_suffix_array_is_sorted(alphabet):
    words = np.random.default_rng(alphabet).integers(0, alphabet, 600)
    words[100:200], words[-1] = 1, SENTINEL
    suffix_array = build_suffix_array(words)
    suffixes = [
        words[start : start + words[start:].argmin()].tolist() for start in suffix_array
    ]
    assert (
        suffixes == sorted(suffixes)
        and sorted(suffix_array) == np.flatnonzero(words).tolist()
    )


@pytest.mark.parametrize("block_bytes", [400, 1 << 20])
def test_finds_all_maximal_matches_regardless_of_block_size(spark, block_bytes):
    rng = random.Random(7)

    def make_random_text(max_words: int, vocabulary: str) -> str:
        return "".join(
            rng.choice(vocabulary) + rng.choice([" ", ", ", "-"])
            for _ in range(rng.randint(3, max_words))
        )

    items = [
        *((item_id, make_random_text(20, "abAé")) for item_id in range(5, 15)),
        (20, "a " * 12),
        (21, "é b é"),
    ]
    rows = [
        *((doc_id, make_random_text(60, "abBé7")) for doc_id in range(60)),
        (60, "A " * 30),
    ]
    benchmark = spark.createDataFrame(items, ITEM_SCHEMA)
    docs = spark.createDataFrame(rows, DOCUMENT_SCHEMA)
    result_rows = with_benchmark_matches(docs, benchmark, 5, block_bytes).collect()
    assert len(result_rows) == len(rows) and 10 < sum(
        row.n_hit > 0 for row in result_rows
    ) < len(rows)
    for row in result_rows:
        matches = brute_force_matches(row.text, items, 5)
        assert list(map(tuple, row.matches)) == filter_maximal_matches(
            matches
        ) and row.n_words == len(split_words(row.text))
        assert row.n_hit == len(
            {
                doc_start + offset
                for doc_start, length, _, _ in matches
                for offset in range(length)
            }
        )
        assert row.item_ids == sorted({item_id for _, _, item_id, _ in matches})
        assert row.longest_match == max(
            (length for _, length, _, _ in matches), default=0
        )


def test_handles_edge_case_documents_and_benchmark_items(spark):
    quote = "one two three four five six seven eight nine ten"
    items = [
        (1, f"{quote} eleven"),
        (1, f"{quote} eleven"),
        (2, None),
        (3, "?!"),
        (None, "nameless item"),
    ]
    rows = [
        *[
            (1, None),
            (2, ""),
            (3, quote[:-4]),
            (4, "ten eleven"),
            (5, "A nameless ITEM."),
        ],
        *[
            (6, quote),
            (6, quote),
            (None, f"{generate_text(random.Random(8), 700_000)} {quote.upper()}"),
        ],
    ]
    docs = add_conflicting_columns(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA), "n_hit", "row", "doc", "found"
    ).coalesce(1)
    benchmark = spark.createDataFrame(items, ITEM_SCHEMA)
    result_df = with_benchmark_matches(docs, benchmark).select(
        "doc_id", "n_words", "n_hit", "item_ids"
    )
    assert to_sorted_tuples(result_df) == to_sorted_tuples(
        [(1, 0, 0, []), (2, 0, 0, []), (3, 9, 0, []), (4, 2, 0, []), (5, 3, 2, [])]
        + [(6, 10, 10, ["1"]), (6, 10, 10, ["1"]), (None, 700_010, 10, ["1"])]
    )
    assert to_sorted_tuples(drop_contaminated(docs, benchmark)) == to_sorted_tuples(
        docs.filter("doc_id < 5")
    )
    assert drop_contaminated(docs, benchmark.limit(0)).count() == len(rows)
    assert with_benchmark_matches(docs.limit(0), benchmark).count() == 0


def test_memory_is_bounded_when_all_items_and_documents_share_a_template():
    template = "answer the question below by choosing one of the four given options"
    count = 20_000
    items = pa.table(
        {
            "item_id": list(map(str, range(count))),
            "text": [f"{template} q{i}" for i in range(count)],
        }
    )
    texts = pa.array([f"page {i} {template} q{3 * i}" for i in range(count)])
    block = decontamination._BenchmarkBlock.of(items, 10)
    match_lengths = []
    tracemalloc.start()
    for batch in block.search(texts):
        assert batch.nbytes < 1 << 23 and set(
            batch.field("item_ids").value_lengths().to_pylist()
        ) == {count}
        match_lengths += batch.field("matches").flatten().field("length").to_pylist()
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert (
        match_lengths == [13 if 3 * i < count else 12 for i in range(count)]
        and peak_bytes < 1 << 27
    )


def test_document_text_is_not_materialized_between_blocks(spark, monkeypatch):
    original_settle = decontamination.settle
    materialized_columns = []
    monkeypatch.setattr(
        decontamination,
        "settle",
        lambda df: materialized_columns.append(df.columns) or original_settle(df),
    )
    benchmark = spark.createDataFrame([(i, f"item {i}") for i in range(3)], ITEM_SCHEMA)
    docs = spark.createDataFrame(
        [(1, "item 0, item 2"), (1, "item 0, item 2"), (2, None)], DOCUMENT_SCHEMA
    )
    result_df = with_benchmark_matches(docs, benchmark, block_bytes=80).select(
        "doc_id", "n_hit", "item_ids"
    )
    assert to_sorted_tuples(result_df) == [
        (1, 4, ["0", "2"]),
        (1, 4, ["0", "2"]),
        (2, 0, []),
    ]
    assert materialized_columns[1:] == [
        ["digest", "found"],
        ["digest", "found"],
        ["digest", "hits"],
    ]
