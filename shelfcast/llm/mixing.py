"""Sample a corpus to match hierarchical target weights, such as by domain, language and source.

The token budget is allocated top-down on a table with one row per tree node. Each leaf's budget
is converted to a number of full epochs plus a cutoff in a seeded hash order, so documents can be
selected without a shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    desc,
    explode,
    from_json,
    greatest,
    lag,
    least,
    lit,
    regexp_count,
    sequence,
    shiftright,
    struct,
    to_json,
    when,
    xxhash64,
)

from shelfcast.llm.scratch import settle
from shelfcast.operators.tables import LookupTable
from shelfcast.terms import SEED

# Cutoffs are found by radix selection, highest bits first. These are the bits left unresolved after each
# pass, so each leaf sorts 4,096 bucket totals twice and then about one in 16 million of its documents.
UNRESOLVED_BITS = (52, 40, 0)


@dataclass(frozen=True)
class MixLevel:
    """One level of the tree, whose nodes are the values of ``column``.

    A node's weight relative to its siblings is ``weights[value]`` (``default`` for unlisted or null
    values) times its token count raised to ``size_exponent``. An exponent of 1 keeps natural
    proportions and 0 ignores them. A weight of 0 excludes the node.
    """

    column: str
    weights: Mapping[str, float] = field(default_factory=dict)
    default: float = 1.0
    size_exponent: float = 0.0

    def __post_init__(self):
        if min([self.default, *self.weights.values()]) < 0:
            raise ValueError(f"The weights of {self.column} must not be negative.")

    def weight_of(self, value: Column) -> Column:
        weight_cases = [
            when(value == name, float(weight)) for name, weight in self.weights.items()
        ]
        return coalesce(*weight_cases, lit(float(self.default)))


@dataclass(frozen=True)
class MixRecipe:
    """The tree's levels, top-down, and the token budget: ``tokens`` if given, else a ``share`` of the corpus."""

    levels: Sequence[MixLevel]
    tokens: int | None = None
    share: float = 1.0
    max_epochs: int = 1
    seed: int = SEED

    def __post_init__(self):
        if (
            not self.levels
            or self.max_epochs < 1
            or min(self.tokens or 0, self.share) < 0
        ):
            raise ValueError(
                "A recipe needs a level, an epoch and a budget that is not negative."
            )


def word_count(text_col: str = "text") -> Column:
    """Count words split on ASCII whitespace, as a tokenizer-free proxy for token count. Null counts as 0."""
    return coalesce(regexp_count(text_col, lit(r"\S+")), lit(0)).cast("long")


def sample_mixture(
    docs: DataFrame, recipe: MixRecipe, token_count: Column
) -> DataFrame:
    """Return the sampled rows of ``docs``, once for each zero-based ``epoch`` in which they are selected.

    ``token_count`` gives the size of a row. In each epoch, a leaf's documents are ordered by a hash
    of the seed, the epoch and ``doc_id``. The leaf contributes the shortest prefix of those epochs
    that reaches its budget from `compute_leaf_budgets`. The result does not depend on partitioning.

    Null is a regular value at each level. A null or negative size counts as 0, and documents are
    never split. Rows in a leaf with the same id, or a null id, tie in the ordering and are selected
    together. An existing ``epoch`` column is replaced, and empty input gives empty output.
    """
    doc_sizes = settle(
        docs.select(*_leaf_and_key_columns(recipe), _token_count_column(token_count))
    )
    budgets = _allocate_budgets(doc_sizes, recipe).filter(col("budget") > 0)
    epochs = LookupTable.of(
        budgets.selectExpr(
            "leaf", "budget div supply AS whole", "budget % supply AS missing"
        ),
        "leaf",
    )
    sample_hash = xxhash64(lit(recipe.seed), "whole", "key")
    cutoffs = _compute_cutoffs(doc_sizes, epochs, sample_hash)

    docs_with_cutoff = cutoffs.attach(
        docs.select(*_leaf_and_key_columns(recipe), struct("*").alias("row")), ["key"]
    )
    n_epochs = col("whole") + coalesce(sample_hash <= col("cut_off"), lit(False)).cast(
        "long"
    )
    epoch = explode(sequence(lit(0), n_epochs.cast("int") - 1)).alias("epoch")
    output_cols = (
        col("row")[name].alias(name) for name in docs.columns if name.lower() != "epoch"
    )
    return docs_with_cutoff.filter(n_epochs > 0).select(*output_cols, epoch)


def compute_leaf_budgets(
    docs: DataFrame, recipe: MixRecipe, token_count: Column
) -> DataFrame:
    """Return each leaf's ``path`` of values, available tokens (``supply``) and allocated ``budget``.

    A node's capacity is its supply times ``max_epochs``. Any excess is redistributed to its siblings
    in proportion to their weights, and to its parent's siblings only once those are all at capacity.
    The budgets sum to the recipe's budget, or to the total capacity if that is smaller.
    """
    return _allocate_budgets(
        docs.select(*_leaf_and_key_columns(recipe), _token_count_column(token_count)),
        recipe,
    ).select("path", "supply", "budget")


def _leaf_and_key_columns(recipe: MixRecipe) -> list[Column]:
    path = array(*(col(level.column).cast("string") for level in recipe.levels))
    return [to_json(path).alias("leaf"), xxhash64("doc_id").alias("key")]


def _token_count_column(token_count: Column) -> Column:
    return greatest(token_count.cast("long"), lit(0)).alias("tokens")


def _allocate_budgets(doc_sizes: DataFrame, recipe: MixRecipe) -> DataFrame:
    path = from_json("leaf", "array<string>")
    weights = [
        level.weight_of(path[depth]) for depth, level in enumerate(recipe.levels)
    ]
    capacity = when(
        array_min(array(*weights)) > 0, col("supply") * recipe.max_epochs
    ).otherwise(0)
    leaf_totals = doc_sizes.groupBy("leaf").agg(F.sum("tokens").alias("supply"))
    leaves = settle(
        leaf_totals.select(path.alias("path"), "supply", capacity.alias("capacity"))
    )

    total_budget = (
        F.round(F.sum("supply") * recipe.share)
        if recipe.tokens is None
        else lit(recipe.tokens)
    )
    nodes = leaves.groupBy(F.slice("path", 1, 0).alias("path")).agg(
        total_budget.cast("long").alias("budget")
    )
    for depth, level in enumerate(recipe.levels):
        children = leaves.groupBy(F.slice("path", 1, depth + 1).alias("path")).agg(
            F.sum("supply").alias("supply"), F.sum("capacity").alias("capacity")
        )
        weight = level.weight_of(col("path")[depth]) * F.pow(
            "supply", level.size_exponent
        )
        children = children.withColumns(
            {
                "parent": F.slice("path", 1, depth),
                "weight": when(col("capacity") > 0, weight),
            }
        )
        nodes = _allocate_to_children(
            children.join(
                nodes.selectExpr("path AS parent", "budget AS offered"), "parent"
            )
        )
    return nodes.withColumn("leaf", to_json("path"))


def _allocate_to_children(children: DataFrame) -> DataFrame:
    """Allocate min(capacity, rate * weight) to each child, at the rate that uses up the parent's budget.

    This is water-filling: children saturate in order of capacity / weight. Assuming that all earlier
    children are saturated gives a lower bound on the rate, and the true rate is the largest of these.
    """
    sibling_window = Window.partitionBy("parent")
    ordered_window = sibling_window.orderBy(col("capacity") / col("weight"), "path")
    cumulative_window = ordered_window.rowsBetween(Window.unboundedPreceding, 0)
    reversed_window = sibling_window.orderBy(
        desc(col("capacity") / col("weight")), desc("path")
    )
    remaining_window = reversed_window.rowsBetween(Window.unboundedPreceding, 0)

    remaining_budget = (
        col("offered") - F.sum("capacity").over(cumulative_window) + col("capacity")
    )
    with_rate = children.withColumn(
        "rate", remaining_budget / F.sum("weight").over(remaining_window)
    )
    unrounded = with_rate.withColumn(
        "exact", least("capacity", F.max("rate").over(sibling_window) * col("weight"))
    )
    # Round the running total rather than each share to preserve the sum.
    rounded = unrounded.withColumn(
        "given", F.round(F.sum("exact").over(cumulative_window)).cast("long")
    )
    budget = least("capacity", col("given") - lag("given", 1, 0).over(ordered_window))
    return rounded.select("path", "supply", budget.alias("budget"))


def _compute_cutoffs(
    doc_sizes: DataFrame, epochs: LookupTable, sample_hash: Column
) -> LookupTable:
    """Return each leaf's full epochs (``whole``) and the hash cutoff that covers its ``missing`` tokens in the next."""
    search_state = epochs
    is_candidate = col("missing") > 0
    cumulative_window = (
        Window.partitionBy("leaf")
        .orderBy("band")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    for unresolved_bits in UNRESOLVED_BITS:
        band = shiftright(sample_hash, unresolved_bits)
        candidates = search_state.attach(doc_sizes, ["key"]).filter(is_candidate)
        band_totals = candidates.groupBy(
            "leaf", "whole", "missing", band.alias("band")
        ).agg(F.sum("tokens").alias("tokens"))
        band_shortfalls = band_totals.withColumn(
            "missing",
            col("missing") - F.sum("tokens").over(cumulative_window) + col("tokens"),
        )
        search_state = LookupTable.of(
            band_shortfalls.filter(col("missing").between(1, col("tokens"))).drop(
                "tokens"
            ),
            "leaf",
        )
        is_candidate = band == col("band")
    cutoffs = search_state.table.selectExpr("leaf", "band AS cut_off")
    return LookupTable.of(
        epochs.table.select("leaf", "whole").join(cutoffs, "leaf", "left"), "leaf"
    )
