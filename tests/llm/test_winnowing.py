"""Tests that Spark SQL winnowing matches a Python reference and satisfies its detection guarantee."""

import random
import re

import pytest
import xxhash
from pyspark.sql.functions import col, lit

from shelfcast.llm.winnowing import (
    CHARACTER_PATTERN,
    WinnowingScheme,
    format_fingerprint,
    fingerprint_similarity,
    shared_hashes,
    shared_spans,
    with_fingerprint,
)
from tests.llm.corpus import DOCUMENT_SCHEMA, generate_text, add_conflicting_columns

SPARK_HASH_SEED = 42


def reference_fingerprints(
    text: str | None, scheme: WinnowingScheme = WinnowingScheme()
) -> list[tuple[int, int]]:
    tokens = re.findall(
        r"\S" if scheme.alone == CHARACTER_PATTERN else r"\S+", (text or "").lower()
    )
    hashes = []
    for start in range(max(1, len(tokens) - scheme.k + 1) if tokens else 0):
        kgram_hash = 0
        for position, token in enumerate(tokens[start : start + scheme.k]):
            shifted = xxhash.xxh64_intdigest(token.encode(), SPARK_HASH_SEED) << (
                scheme.k - 1 - position
            )
            kgram_hash ^= shifted % 2**64 | shifted >> 64
        hashes.append(kgram_hash - 2**64 * (kgram_hash >= 2**63))
    starts = range(max(1, len(hashes) - scheme.window + 1) if hashes else 0)
    windows = (range(len(hashes))[start : start + scheme.window] for start in starts)
    selected_positions = {
        min(reversed(window), key=hashes.__getitem__) for window in windows
    }
    return [(position, hashes[position]) for position in sorted(selected_positions)]


@pytest.mark.parametrize(
    "scheme",
    [
        WinnowingScheme(),
        WinnowingScheme(1, 1),
        WinnowingScheme(2, 5),
        WinnowingScheme(30, 11, CHARACTER_PATTERN),
    ],
)
def test_fingerprints_match_reference(spark, scheme):
    rng = random.Random(1)
    texts = [
        *(generate_text(rng, num_words) for num_words in range(60)),
        *(" ".join(rng.choices("aB", k=90)) for _ in range(9)),
    ]
    fingerprints_df = with_fingerprint(
        spark.createDataFrame(list(enumerate(texts)), DOCUMENT_SCHEMA), scheme=scheme
    )
    for row in fingerprints_df.collect():
        assert list(map(tuple, row.fingerprint)) == reference_fingerprints(
            row.text, scheme
        )
    plan = fingerprints_df._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in ("Python", "Arrow", "Exchange"))


def test_shared_passage_is_detected_at_guarantee_threshold_but_not_below_k(spark):
    rng = random.Random(2)
    scheme = WinnowingScheme()
    rows = []

    def make_unique_words(count: int) -> list[str]:
        return [f"w{rng.getrandbits(60)}" for _ in range(count)]

    for length in [scheme.guarantee, scheme.k - 1] * 100:
        passage, starts = make_unique_words(length), [
            rng.randint(1, 30) for _ in range(2)
        ]
        rows.append(
            (
                length,
                *starts,
                *(
                    " ".join(make_unique_words(start) + passage + make_unique_words(9))
                    for start in starts
                ),
            )
        )
    pairs_df = spark.createDataFrame(
        rows, "length int, here int, there int, text string, other string"
    )
    fingerprints_df = with_fingerprint(with_fingerprint(pairs_df), "other", "other")
    for row in fingerprints_df.withColumn(
        "shared", shared_hashes(col("fingerprint"), col("other"))
    ).collect():
        assert bool(row.shared) == (row.length == scheme.guarantee)
        for _, (position,), (other_position,) in row.shared:
            assert (
                0
                <= position - row.here
                == other_position - row.there
                <= row.length - scheme.k
            )


def test_fingerprints_handle_edge_cases(spark):
    long_text = generate_text(random.Random(3), 200_000)
    texts = [
        None,
        "",
        " \t\n",
        "One  TWO\n",
        "one two",
        "one two",
        "ha " * 14,
        long_text,
        "日本語の文",
        "日 本 語 の 文",
    ]
    docs = spark.createDataFrame(
        [(None, text, i) for i, text in enumerate(texts)],
        f"{DOCUMENT_SCHEMA}, place int",
    )
    conflicting_df = add_conflicting_columns(
        docs, "Fingerprint", "row", "tokens", "hashes", "prints", "a.b"
    )
    rows = with_fingerprint(conflicting_df).orderBy("place").collect()
    fingerprints = [list(map(tuple, row.fingerprint)) for row in rows]
    assert (
        fingerprints[:3] == [[]] * 3
        and fingerprints[3] == fingerprints[4] == fingerprints[5]
        and len(fingerprints[3]) == 1
    )
    assert [position for position, _ in fingerprints[6]] == [7, 8, 9]
    assert (
        fingerprints[7] == reference_fingerprints(long_text)
        and fingerprints[8] == fingerprints[9]
    )
    assert (
        rows[0][4:] == ("clutter",) * 5 and with_fingerprint(docs.limit(0)).count() == 0
    )


def test_fingerprint_similarity_and_formatting(spark):
    fingerprint_type = "array<struct<position int, hash long>>"
    rows = [([(0, 10), (4, -1), (9, 10)], [(1, 10), (2, 3)]), ([], []), ([], [(0, 1)])]
    pairs_df = spark.createDataFrame(
        rows, f"one {fingerprint_type}, other {fingerprint_type}"
    )
    actual = pairs_df.select(
        fingerprint_similarity(col("one"), col("other")), format_fingerprint(col("one"))
    ).collect()
    assert list(map(tuple, actual)) == [
        (1 / 3, "0:A 4:FFFFFFFFFFFFFFFF 9:A"),
        (1, ""),
        (0, ""),
    ]


def test_shared_hashes_match_reference_for_long_repetitive_and_empty_texts(spark):
    def group_positions_by_hash(text: str | None) -> dict[int, list[int]]:
        positions = {}
        for position, hash_value in reference_fingerprints(text):
            positions.setdefault(hash_value, []).append(position)
        return positions

    words = [f"w{i}" for i in range(200_000)]
    long_pair = " ".join(words), " ".join(
        words[150_000:] + words[:120_000] + words[:50]
    )
    rows = [
        long_pair,
        ("ha " * 20_000, "ha " * 30),
        (None, "a b"),
        ("", ""),
        ("a b", "A B"),
    ]
    fingerprints_df = with_fingerprint(
        spark.createDataFrame(rows, "text string, other string")
    )
    shared_col = shared_hashes(col("fingerprint"), col("other"))
    for texts, (actual,) in zip(
        rows,
        with_fingerprint(fingerprints_df, "other", "other")
        .select(shared_col)
        .collect(),
    ):
        left, right = map(group_positions_by_hash, texts)
        assert list(map(tuple, actual)) == [
            (hash_value, left[hash_value], right[hash_value])
            for hash_value in left
            if hash_value in right
        ]
    null_other_df = fingerprints_df.withColumn(
        "other", lit(None).cast(fingerprints_df.schema["fingerprint"].dataType)
    )
    assert null_other_df.select(shared_col).first()[0] is None


def test_each_shared_passage_yields_one_span_with_boundary_error_below_window_size(
    spark,
):
    rng = random.Random(4)
    scheme = WinnowingScheme()
    rows = []
    expected = []

    def make_unique_words(count: int) -> list[str]:
        return [f"w{rng.getrandbits(60)}" for _ in range(count)]

    for lengths in [
        [100_000],
        *([scheme.guarantee, rng.randint(13, 200), 60] for _ in range(40)),
        [],
    ]:
        words = make_unique_words(rng.randrange(20))
        other_words = []
        passage_bounds = []
        for passage in map(make_unique_words, lengths):
            passage_bounds.append((len(words), len(words) + len(passage)))
            words = words + passage + make_unique_words(30)
            other_words = passage + make_unique_words(7) + other_words
        rows.append((" ".join(words), " ".join(other_words)))
        expected.append(passage_bounds)
    pairs_df = spark.createDataFrame(
        [*rows, (None, "a"), ("", ""), ("a b", "A B")], "text string, other string"
    )
    fingerprints_df = with_fingerprint(with_fingerprint(pairs_df), "other", "other")
    spans_col = shared_spans(col("fingerprint"), col("other"))
    *actual, null_text_spans, empty_text_spans, short_text_spans = (
        row[0] for row in fingerprints_df.select(spans_col).collect()
    )
    for passage_bounds, row_spans in zip(expected, actual, strict=True):
        for (start, end), span in zip(passage_bounds, row_spans, strict=True):
            assert (
                0 <= span.start - start < scheme.window
                and 0 <= end - span.end < scheme.window
            )
    assert null_text_spans == empty_text_spans == [] and list(
        map(tuple, short_text_spans)
    ) == [(0, scheme.k, 1)]
    null_other_df = fingerprints_df.withColumn(
        "other", lit(None).cast(fingerprints_df.schema["fingerprint"].dataType)
    )
    assert null_other_df.select(spans_col).first()[0] is None
