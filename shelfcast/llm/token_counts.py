"""Corpus token statistics, derived from an exact histogram of document lengths in tokens.

The histogram is small, since k distinct lengths require about k^2/2 tokens or more. Once it is stored,
totals, quantiles and truncation loss at any context limit can be computed without re-tokenizing.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    when,
)

from shelfcast.llm.batches import apply_text_udf
from shelfcast.llm.scratch import settle
from shelfcast.llm.tokenizing import ENCODER_BATCH_BYTES, load_encoder
from shelfcast.operators.ranking import with_running_totals
from shelfcast.operators.tables import with_materialized_column


def with_token_count(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Add or replace ``n_tokens``, the token count of the untruncated ``text`` (0 if null or empty)."""
    encode = load_encoder(docs.sparkSession, tokenizer_path)

    def count_tokens(texts):
        return pa.array(np.diff(encode(texts)[1]))

    return with_materialized_column(
        docs, "n_tokens", apply_text_udf(count_tokens, "long", ENCODER_BATCH_BYTES)
    )


def length_histogram(token_counts_df: DataFrame) -> DataFrame:
    """Return one row per distinct ``n_tokens``, with its document count ``n_docs`` and cumulative statistics.

    - ``docs_at_least`` and ``tokens_at_least`` are sums over documents of this length or longer.
    - ``share_at_most`` is the fraction of documents of this length or shorter, used for quantiles.
    - ``truncated_tokens`` is the number of tokens retained if the context limit is this length. Down
      to the next shorter length, it falls by ``docs_at_least`` for each token removed from the limit.
    - ``total_docs`` and ``total_tokens`` are corpus-wide totals.

    Duplicate rows are counted, and a null count is treated as 0. Other columns are ignored, and
    empty input produces empty output.
    """
    length = coalesce("n_tokens", lit(0)).cast("long").alias("n_tokens")
    doc_counts_df = settle(
        token_counts_df.groupBy(length).agg(count("*").alias("docs"))
    )
    totals_df = doc_counts_df.withColumn("tokens", col("n_tokens") * col("docs"))
    cumulative_df = with_running_totals(
        totals_df, [desc("n_tokens")], ["docs", "tokens"]
    )
    return cumulative_df.selectExpr(
        "n_tokens",
        "docs AS n_docs",
        "docs_so_far AS docs_at_least",
        "tokens_so_far AS tokens_at_least",
        "(docs_overall - docs_so_far + docs) / docs_overall AS share_at_most",
        "tokens_overall - tokens_so_far + n_tokens * docs_so_far AS truncated_tokens",
        "docs_overall AS total_docs",
        "tokens_overall AS total_tokens",
    )


def length_quantiles(
    histogram_df: DataFrame, probabilities: Sequence[float]
) -> DataFrame:
    """For each probability (``share``), return the smallest ``n_tokens`` covering that fraction of documents."""
    decimal_probabilities = array(
        *(lit(Decimal(str(probability))) for probability in probabilities)
    )
    exploded_df = histogram_df.withColumn("share", explode(decimal_probabilities))
    candidates_df = exploded_df.filter(
        expr("total_docs - docs_at_least + n_docs >= share * total_docs")
    )
    return candidates_df.groupBy(col("share").cast("double").alias("share")).agg(
        F.min("n_tokens").alias("n_tokens")
    )


def truncation_totals(histogram_df: DataFrame, limits: Sequence[int]) -> DataFrame:
    """For each ``context_limit``, count truncated documents (``docs_cut``), ``tokens_kept`` and ``tokens_lost``."""
    exploded_df = histogram_df.withColumn(
        "context_limit", explode(lit(list(limits)).cast("array<long>"))
    )
    exceeds_limit = col("n_tokens") > col("context_limit")
    over_limit_df = exploded_df.groupBy("context_limit", "total_tokens").agg(
        F.max(when(exceeds_limit, col("docs_at_least")).otherwise(0)).alias("docs_cut"),
        F.max(when(exceeds_limit, col("tokens_at_least")).otherwise(0)).alias(
            "their_tokens"
        ),
    )
    tokens_lost = col("their_tokens") - col("context_limit") * col("docs_cut")
    tokens_kept = col("total_tokens") - tokens_lost
    return over_limit_df.select(
        "context_limit",
        "docs_cut",
        tokens_kept.alias("tokens_kept"),
        tokens_lost.alias("tokens_lost"),
    )
