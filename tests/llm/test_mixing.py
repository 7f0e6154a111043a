"""Tests for hierarchical token budget allocation and per-leaf sampling across epochs."""

import itertools
import random
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql.functions import col, explode, lit, xxhash64

from shelfcast.llm.mixing import (
    MixLevel,
    MixRecipe,
    compute_leaf_budgets,
    sample_mixture,
    word_count,
)
from tests.llm.corpus import to_sorted_tuples, add_conflicting_columns

TOKEN_COUNT_SCHEMA = (
    "doc_id long, domain string, lang string, source string, tokens long"
)
LEVELS = (
    MixLevel("domain", {"web": 3, "books": 1, "spam": 0}),
    MixLevel("lang", {"en": 2}),
    MixLevel("source"),
)
AVAILABLE_TOKENS = {
    ("web", "en", "scarce"): 50,
    ("web", "en", "ample"): 10_000,
    ("web", "de", "ample"): 10_000,
    ("books", "en", "scarce"): 100,
    ("books", "de", "scarce"): 400,
    ("spam", "en", "ample"): 10_000,
}


@pytest.mark.parametrize(
    ("tokens", "max_epochs", "expected"),
    [
        # Every leaf has enough tokens.
        (120, 1, [30, 30, 30, 20, 10, 0]),
        # A source's shortfall is redistributed within its language, and a language's within its domain.
        (1200, 1, [50, 550, 300, 100, 200, 0]),
        # Books are exhausted after two epochs, so the remainder goes to web, split by its child weights.
        (7000, 2, [100, 3900, 2000, 200, 800, 0]),
        # Every leaf with a nonzero weight is exhausted.
        (10**6, 1, [50, 10_000, 10_000, 100, 400, 0]),
    ],
)
def test_shortfall_is_redistributed_to_siblings_first(
    spark, tokens, max_epochs, expected
):
    docs = spark.createDataFrame(
        [(0, *path, available) for path, available in AVAILABLE_TOKENS.items()],
        TOKEN_COUNT_SCHEMA,
    )
    budgets = compute_leaf_budgets(
        docs, MixRecipe(LEVELS, tokens, max_epochs=max_epochs), col("tokens")
    ).collect()
    assert {tuple(row.path): row.budget for row in budgets} == dict(
        zip(AVAILABLE_TOKENS, expected)
    )


def reference_token_allocation(
    available: dict[tuple, int], recipe: MixRecipe
) -> Counter:
    """Allocate tokens one at a time, picking the non-exhausted child with the lowest allocation-to-weight ratio."""
    allocated = Counter()

    def allocation_ratio(node: tuple) -> float:
        level = recipe.levels[len(node) - 1]
        size = sum(n for leaf, n in available.items() if leaf[: len(node)] == node)
        return (allocated[node] + 0.5) / (
            level.weights.get(node[-1], level.default) * size**level.size_exponent
        )

    for _ in range(recipe.tokens):
        node, eligible_leaves = (), [
            leaf
            for leaf, n in available.items()
            if allocated[leaf] < n * recipe.max_epochs
        ]
        for depth in range(len(recipe.levels)):
            node = min(
                sorted(
                    {
                        leaf[: depth + 1]
                        for leaf in eligible_leaves
                        if leaf[:depth] == node
                    }
                ),
                key=allocation_ratio,
            )
            allocated[node] += 1
    return allocated


@pytest.mark.parametrize("share", [0.4, 1.7])
def test_budgets_match_reference_allocation(spark, share):
    rng = random.Random(10)
    available = {
        leaf: rng.choice([5, 40, 600]) for leaf in itertools.product("abc", "xy", "123")
    }
    levels = (
        MixLevel("domain", {"a": 5, "b": 2}),
        MixLevel("lang", {"x": 3}),
        MixLevel("source", size_exponent=0.5),
    )
    recipe = MixRecipe(levels, round(share * sum(available.values())), max_epochs=2)
    docs = spark.createDataFrame(
        [(0, *path, tokens) for path, tokens in available.items()], TOKEN_COUNT_SCHEMA
    )
    budgets = {
        tuple(row.path): row.budget
        for row in compute_leaf_budgets(docs, recipe, col("tokens")).collect()
    }
    expected = reference_token_allocation(available, recipe)
    # Rounding may differ between the implementations by one token per level.
    assert budgets == pytest.approx(
        {leaf: expected[leaf] for leaf in available}, abs=len(levels)
    )
    assert sum(budgets.values()) == recipe.tokens


def test_samples_shortest_epoch_prefix_meeting_each_leaf_budget(spark):
    rng = random.Random(9)
    paths = [*AVAILABLE_TOKENS, (None, None, None), ("web", None, "ample")]
    rows = [
        (doc_id, *rng.choices(paths, [1, 30, 9, 2, 3, 3, 2, 2])[0], rng.randrange(50))
        for doc_id in range(9000)
    ]
    rows += [
        *rows[:20],
        *[(None, *paths[1], 5)] * 3,
        (-1, *paths[1], None),
        (-2, *paths[1], -4),
        (-3, *paths[2], 9000),
    ]
    docs = add_conflicting_columns(
        spark.createDataFrame(rows, TOKEN_COUNT_SCHEMA),
        "epoch",
        "leaf",
        "key",
        "whole",
        "row",
    )
    recipe = MixRecipe(
        (*LEVELS[:2], MixLevel("source", size_exponent=0.5)), share=0.7, max_epochs=3
    )

    budgets = {
        tuple(row.path): row.budget
        for row in compute_leaf_budgets(docs, recipe, col("tokens")).collect()
    }
    assert sum(budgets.values()) == round(
        0.7 * sum(max(row[-1] or 0, 0) for row in rows)
    )
    epochs_df = docs.withColumn("epoch", explode(lit([0, 1, 2]).cast("array<long>")))
    sort_key = xxhash64(lit(recipe.seed), "epoch", xxhash64("doc_id"))
    expected = []
    sampled_tokens = Counter()
    last_sampled = {}
    for row in epochs_df.orderBy("epoch", sort_key).collect():
        path = row[1:4]
        if sampled_tokens[path] < budgets[path] or last_sampled.get(path) == (
            row.doc_id,
            row.epoch,
        ):
            sampled_tokens[path] += max(row.tokens or 0, 0)
            last_sampled[path] = (row.doc_id, row.epoch)
            expected.append((row.doc_id, row.epoch, "clutter"))

    mixture_df = sample_mixture(docs.repartition(5), recipe, col("tokens"))
    assert to_sorted_tuples(
        mixture_df.select("doc_id", "epoch", "leaf")
    ) == to_sorted_tuples(expected)
    assert {epoch for _, epoch, _ in expected} == {0, 1, 2}
    reseeded_df = sample_mixture(docs, replace(recipe, seed=1), col("tokens"))
    assert to_sorted_tuples(
        reseeded_df.select("doc_id", "epoch", "leaf")
    ) != to_sorted_tuples(expected)
    plan = mixture_df._jdf.queryExecution().executedPlan().toString()
    assert not any(
        node in plan for node in ("Python", "Arrow", "Cartesian", "NestedLoop")
    )


def test_word_count_handles_null_empty_and_long_texts(spark):
    texts_df = spark.createDataFrame(
        [(None,), ("",), (" a\tb\n",), ("word " * 200_000,)], "text string"
    )
    assert [count for (count,) in texts_df.select(word_count()).collect()] == [
        0,
        0,
        2,
        200_000,
    ]


def test_empty_input_returns_empty_mixture(spark):
    assert (
        sample_mixture(
            spark.createDataFrame([], TOKEN_COUNT_SCHEMA),
            MixRecipe(LEVELS),
            col("tokens"),
        ).count()
        == 0
    )


def test_rejects_negative_weights():
    with pytest.raises(ValueError, match="negative"):
        MixLevel("lang", {"en": -1})
