"""Audit what each filter in a cleaning pipeline removes, for every possible filter order.

Each document is reduced to a bitmask of the filters it fails. Mask counts are additive across
subsets of the corpus, and are enough to evaluate every order without rescanning the text.
"""

from __future__ import annotations

import itertools
import json
import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_remove,
    bit_count,
    bool_or,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    from_json,
    inline,
    length,
    lit,
    regexp_count,
    size,
    spark_partition_id,
    split,
    when,
    xxhash64,
)

from shelfcast.llm.counting_bloom import COUNTERS_PER_KEY, CountingBloomFilter
from shelfcast.llm.scratch import settle
from shelfcast.operators.tables import BROADCAST_LIMIT_BYTES, LookupTable, alias_columns

# Seven filters already have 5,040 permutations.
MAX_FILTERS = 7


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return coalesce("text", lit(""))


def _split_words() -> Column:
    return array_remove(split(text_or_empty(), r"[\x20\x09-\x0D]"), "")


def is_too_short(words: int) -> Column:
    """Check whether the text has fewer than ``words`` words, splitting on ASCII whitespace."""
    return size(_split_words()) < words


def is_too_repetitive(distinct_percent: int) -> Column:
    """Check whether fewer than ``distinct_percent`` percent of the words are distinct (case-sensitive)."""
    return 100 * size(array_distinct(_split_words())).cast(
        "long"
    ) < distinct_percent * size(_split_words()).cast("long")


def has_too_many_capitals(percent: int) -> Column:
    """Check whether more than ``percent`` percent of the characters are uppercase A-Z."""
    uppercase_count = regexp_count(text_or_empty(), lit("[A-Z]"))
    return 100 * uppercase_count.cast("long") > percent * length(text_or_empty()).cast(
        "long"
    )


def contains_any(characters: str) -> Column:
    """Check whether the text contains any of ``characters``."""
    return text_or_empty().rlike(
        "[" + "".join(f"\\x{{{ord(character):X}}}" for character in characters) + "]"
    )


def audit_filters(
    docs: DataFrame,
    labels: DataFrame,
    filters: Mapping[str, Column],
    duplicates: str,
    group_col: str = "lang",
) -> DataFrame:
    """Report every step of every filter order per group. See `count_by_filter_mask` and `build_filter_order_report`."""
    return build_filter_order_report(
        count_by_filter_mask(docs, labels, filters, group_col), [*filters, duplicates]
    )


def count_by_filter_mask(
    docs: DataFrame,
    labels: DataFrame,
    filters: Mapping[str, Column],
    group_col: str = "lang",
    counters_per_text: float = COUNTERS_PER_KEY,
    broadcast_bytes: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Count all ``documents``, and the ``good`` and ``toxic`` ones, per ``part`` and ``mask`` of failed filters.

    ``part`` holds the value of ``group_col``. ``filters`` are the failure conditions for a row of
    ``docs``, assigned to bits from the least significant up. The next bit is set if the same ``text``
    appears anywhere with a smaller ``doc_id``. A counting Bloom filter first rules out texts that are
    definitely unique, so only the rest are shuffled and compared in full. ``counters_per_text`` and
    ``broadcast_bytes`` affect performance only, never the result.

    A null text or group is treated as the empty string, and a null condition passes. Texts are never
    truncated. Repeated rows are each counted and are not flagged as duplicates of each other. A row
    with a null id is never a duplicate and never makes another row one. A document is good or toxic if
    any of its ``labels`` has 1 for ``quality`` or ``toxic``, respectively. Other columns are ignored,
    and empty input produces empty output.
    """
    bits = (
        coalesce(fails.cast("int"), lit(0)) * (1 << bit)
        for bit, fails in enumerate(filters.values())
    )
    key_cols = xxhash64(text_or_empty()).alias("key"), spark_partition_id().alias(
        "home"
    )
    group_value = coalesce(col(group_col).cast("string"), lit(""))
    doc_masks = settle(
        docs.select(
            "doc_id",
            *key_cols,
            group_value.alias("part"),
            sum(bits, lit(0)).alias("mask"),
        )
    )

    texts = docs.select("doc_id", *key_cols, text_or_empty().alias("text"))
    candidates = CountingBloomFilter.of(doc_masks, counters_per_text).possible_repeats(
        texts, broadcast_bytes
    )
    canonical_ids = LookupTable.of(
        _find_canonical_ids(candidates), "key", limit_bytes=broadcast_bytes
    )
    is_duplicate = coalesce(~array_contains("original_ids", col("doc_id")), lit(False))

    label_flags = {
        name: bool_or(col(label) == 1)
        for name, label in (("good", "quality"), ("toxic", "toxic"))
    }
    return (
        canonical_ids.attach(doc_masks, salt_by=["doc_id"])
        .join(
            labels.groupBy("doc_id").agg(*alias_columns(label_flags)).hint("merge"),
            "doc_id",
            "left",
        )
        .groupBy(
            "part",
            (col("mask") + is_duplicate.cast("int") * (1 << len(filters))).alias(
                "mask"
            ),
        )
        .agg(
            count("*").alias("documents"),
            *(count_if(name).alias(name) for name in label_flags),
        )
    )


def _find_canonical_ids(candidates: DataFrame) -> DataFrame:
    """For each ``key`` with duplicates, return the smallest id of each distinct text with that key."""
    by_text = candidates.groupBy("key", "text").agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    )
    by_key = by_text.groupBy("key").agg(
        collect_list("first").alias("original_ids"),
        bool_or(col("first") < col("last")).alias("repeats"),
    )
    return by_key.filter("repeats").drop("repeats")


def build_filter_order_report(
    mask_counts: DataFrame, filter_names: Sequence[str]
) -> DataFrame:
    """Expand `count_by_filter_mask` output to one row per ``part``, ``filter_order`` and ``step``, including all-zero rows.

    ``filter_names`` names the mask bits, and ``filter_order`` concatenates them in execution order.
    Each row counts the documents ``kept`` after the step and ``removed`` by it. ``good_lost`` and
    ``toxic_lost`` count the removed documents with those labels. Of the documents that fail the step's
    filter, ``redundant`` were removed by an earlier step and ``unique_fails`` fail no other filter.
    ``shapley`` is the number of documents the filter removes, summed over all orders.
    """
    if len(set(filter_names)) != len(filter_names) or len(filter_names) > MAX_FILTERS:
        raise ValueError(
            f"An audit takes up to {MAX_FILTERS} filters with different names."
        )
    steps = [
        (
            "".join(filter_names[bit] for bit in order),
            position + 1,
            1 << current_bit,
            sum(1 << bit for bit in order[:position]),
        )
        for order in itertools.permutations(range(len(filter_names)))
        for position, current_bit in enumerate(order)
    ]
    fields = ("filter_order", "step", "own", "earlier")
    steps_array = from_json(
        lit(json.dumps([dict(zip(fields, step)) for step in steps])),
        "array<struct<filter_order string, step int, own int, earlier int>>",
    )
    mask = col("mask")
    fails, already_removed = (
        mask.bitwiseAND(col(mask_col)) != 0 for mask_col in ("own", "earlier")
    )

    def sum_if(condition: Column, measure: Column = col("documents")) -> Column:
        return F.sum(when(condition, measure).otherwise(0))

    # Among the filters a document fails, each runs first in the same number of permutations.
    orders_as_first = call_function(
        "div", lit(math.factorial(len(filter_names))), bit_count(mask)
    )
    measures = {
        "kept": sum_if(~fails & ~already_removed),
        "removed": sum_if(fails & ~already_removed),
        "redundant": sum_if(fails & already_removed),
        "unique_fails": sum_if(mask == col("own")),
        "good_lost": sum_if(fails & ~already_removed, col("good")),
        "toxic_lost": sum_if(fails & ~already_removed, col("toxic")),
        "shapley": sum_if(fails, col("documents") * orders_as_first),
    }
    return (
        mask_counts.select("*", inline(steps_array))
        .groupBy("part", "filter_order", "step")
        .agg(*alias_columns(measures))
    )
