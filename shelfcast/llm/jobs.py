"""Corpus jobs: each applies one operator, with its production settings, to the tables in ``data``."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat_ws, crc32, lit, sha2, size, when

from shelfcast.llm import (
    chat,
    decontamination,
    embedding_dedup,
    filter_audit,
    jaccard,
    language_id,
    mixing,
    quality,
    toxicity,
)
from shelfcast.llm.mixing import MixLevel, MixRecipe
from shelfcast.llm.scratch import settle
from shelfcast.llm.token_counts import length_histogram, with_token_count
from shelfcast.llm.token_shards import read_token_shards, write_token_shards
from shelfcast.llm.training import Weights, is_in_fold
from shelfcast.runtime import repartition_small_scan, new_scratch_path
from shelfcast.sources.readers import Source, read_raw_table

# Each classifier holds out one fold for evaluation: (number of folds, held-out fold).
TOXICITY_HOLD_OUT = 3, 1
LANGUAGE_HOLD_OUT = 4, 2
QUALITY_HOLD_OUT = 5, 0

# The default mix. Documents have no domain column, so each domain is defined as a list of sources.
SOURCES_BY_DOMAIN = {
    "books": ("src1", "src2", "src3"),
    "encyclopedia": ("src4", "src5"),
    "news": ("src6", "src7", "src8", "src9"),
}
DEFAULT_DOMAIN = "web"
TRAINING_MIX = MixRecipe(
    levels=(
        MixLevel(
            "domain", {"web": 0.45, "books": 0.2, "encyclopedia": 0.15, "news": 0.2}
        ),
        MixLevel("lang", {"en": 0.5, "de": 0.17, "fr": 0.17, "es": 0.16}, default=0.02),
        MixLevel("source", size_exponent=0.5),
    ),
    max_epochs=3,
)
# The same weights without upsampling, for a corpus that has just been deduplicated.
SINGLE_EPOCH_MIX = replace(TRAINING_MIX, share=0.8, max_epochs=1)


def token_length_histogram(
    spark: SparkSession, data: Source, tokenizer_path: str | None = None
) -> DataFrame:
    """Count documents by token length and report how much of the corpus each context limit retains."""
    return length_histogram(
        with_token_count(read_documents(spark, data), tokenizer_path)
    )


def chat_perspectives(spark: SparkSession, data: Source) -> DataFrame:
    """Render each conversation as a training example from each participant's perspective, with loss masks."""
    return chat.render_perspectives(read_raw_table(spark, data, "conversations"))


def embedding_duplicates(spark: SparkSession, data: Source) -> DataFrame:
    """Group near-duplicate embeddings at a cosine similarity of 0.95 and flag the one to keep in each group."""
    return embedding_dedup.find_embedding_duplicates(
        read_raw_table(spark, data, "embeddings")
    )


def toxicity_scores(spark: SparkSession, data: Source) -> DataFrame:
    """Score each document's probability of being toxic, after normalizing obfuscated spellings."""
    docs = read_documents(spark, data)
    held_out = is_in_fold(*TOXICITY_HOLD_OUT)
    model = toxicity.fit_toxicity_model(
        docs, read_raw_table(spark, data, "labels").filter(~held_out)
    )
    return toxicity.with_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def near_duplicate_groups(spark: SparkSession, data: Source) -> DataFrame:
    """Group near-duplicate documents at a Jaccard similarity of 0.75 on five-word shingles."""
    return jaccard.find_jaccard_duplicates(
        read_documents(spark, data), count_links=False
    )


def benchmark_overlap(spark: SparkSession, data: Source) -> DataFrame:
    """Count the words in each document that match the benchmark, with a digest of the matched item ids."""
    matches = decontamination.with_benchmark_matches(
        read_documents(spark, data), read_raw_table(spark, data, "benchmark")
    )
    return matches.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(concat_ws(",", "item_ids"), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
        "longest_match",
    )


def document_languages(spark: SparkSession, data: Source) -> DataFrame:
    """Predict the language of each document from its text alone."""
    docs = read_documents(spark, data)
    held_out = is_in_fold(*LANGUAGE_HOLD_OUT)
    model = language_id.fit_language_id_model(docs.filter(~held_out))
    return language_id.with_language(docs, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def quality_scores(spark: SparkSession, data: Source) -> DataFrame:
    """Score each document's probability of being high quality and flag those that meet the threshold."""
    docs = read_documents(spark, data)
    scored = quality.with_quality(
        docs, train_quality_model(docs, read_raw_table(spark, data, "labels"))
    )
    return scored.select(
        "doc_id", is_in_fold(*QUALITY_HOLD_OUT).alias("held_out"), "score", "predicted"
    )


def source_mix(
    spark: SparkSession, data: Source, recipe: MixRecipe = TRAINING_MIX
) -> DataFrame:
    """Sample documents for each epoch to match the recipe's weights, using word counts as token counts."""
    docs = read_raw_table(spark, data, "documents")
    doc_sizes = docs.select(
        "doc_id",
        source_to_domain(),
        "lang",
        "source",
        mixing.word_count().alias("n_tokens"),
    )
    return mixing.sample_mixture(settle(doc_sizes), recipe, col("n_tokens"))


def packed_tokens(
    spark: SparkSession,
    data: Source,
    output_dir: str | None = None,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Write all documents as bit-packed token shards and return a manifest of their contents."""
    return export_tokens(
        read_raw_table(spark, data, "documents"), output_dir, tokenizer_path
    )


def filter_interactions(spark: SparkSession, data: Source) -> DataFrame:
    """Report what five cleaning filters remove per language in every filter order, and the labelled data lost."""
    filters = {
        "A": filter_audit.is_too_short(words=200),
        "B": filter_audit.is_too_repetitive(distinct_percent=50),
        "C": filter_audit.has_too_many_capitals(percent=3),
        "D": filter_audit.contains_any("#$%&*|"),
    }
    docs = read_raw_table(spark, data, "documents")
    labels = read_raw_table(spark, data, "labels")
    return filter_audit.audit_filters(docs, labels, filters, duplicates="E")


def read_documents(spark: SparkSession, data: Source) -> DataFrame:
    """Read the documents table with at least one partition per core."""
    return repartition_small_scan(read_raw_table(spark, data, "documents"))


def train_quality_model(docs: DataFrame, labels: DataFrame) -> Weights:
    """Train the quality model, excluding the held-out fold."""
    return quality.fit_quality_model(
        docs, labels.filter(~is_in_fold(*QUALITY_HOLD_OUT))
    )


def source_to_domain() -> Column:
    """Map ``source`` to its ``domain`` in the default mix."""
    domain_cases = [
        when(col("source").isin(*sources), domain)
        for domain, sources in SOURCES_BY_DOMAIN.items()
    ]
    return coalesce(*domain_cases, lit(DEFAULT_DOMAIN)).alias("domain")


def export_tokens(
    docs: DataFrame, output_dir: str | None = None, tokenizer_path: str | None = None
) -> DataFrame:
    """Write token shards, then read back each document's offset, token count and token id checksum."""
    shard_dir = output_dir or new_scratch_path(docs.sparkSession, "tokens")
    write_token_shards(docs, shard_dir, tokenizer_path)
    tokenized_docs = read_token_shards(docs.sparkSession, shard_dir)
    return tokenized_docs.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )
