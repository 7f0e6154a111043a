"""From raw documents to token files: filter by quality, deduplicate, decontaminate, mix and pack.

Each stage takes a Spark session, the output of the previous stage, and the directory containing the
``labels`` and ``benchmark`` tables. All but the last stage return a subset of their input rows, unchanged.
Every stage treats null text as empty and returns an empty result for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from shelfcast.llm import decontamination, jaccard, jobs, mixing, quality
from shelfcast.llm.scratch import settle
from shelfcast.runtime import repartition_small_scan
from shelfcast.sources.readers import Source, read_raw_table


def keep_good_quality(
    spark: SparkSession, docs: DataFrame, sf_dir: Source
) -> DataFrame:
    """Drop documents rejected by the quality classifier. If there are no training labels, keep all rows.

    Texts are scored without truncation, and a score equal to the threshold passes. Duplicate rows are kept or
    dropped together. Rows with a null id are scored but not used for training. Other columns pass through,
    regardless of name.
    """
    model = jobs.train_quality_model(docs, read_raw_table(spark, sf_dir, "labels"))
    return quality.drop_low_quality(repartition_small_scan(docs), model)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: Source
) -> DataFrame:
    """Remove exact and near duplicates, keeping the smallest id per group. Blank texts are never duplicates.

    Texts are compared without truncation. Identical rows are kept once, ties on id are broken by a hash
    of the text, and null ids sort last. Other columns pass through, regardless of name.
    """
    return jaccard.drop_near_duplicates(docs)


def keep_uncontaminated(
    spark: SparkSession, docs: DataFrame, sf_dir: Source
) -> DataFrame:
    """Drop documents that contain benchmark text.

    Texts are searched without truncation. Only the text is checked, so duplicate rows are kept or dropped
    together and ids may be null or non-unique. Other columns pass through, regardless of name.
    """
    return decontamination.drop_contaminated(
        docs, read_raw_table(spark, sf_dir, "benchmark")
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: Source) -> DataFrame:
    """Sample 80% of the words using the default mixture weights, without replacement.

    Documents are never split, regardless of length. A null language or source is treated as a regular
    value. Within a source and language, rows with the same id (including null) are sampled together.
    Other columns pass through, regardless of name.
    """
    docs_with_domain = docs.select(
        "doc_id", jobs.source_to_domain(), "lang", "source", struct("*").alias("doc")
    )
    return mixing.sample_mixture(
        docs_with_domain, jobs.SINGLE_EPOCH_MIX, mixing.word_count("doc.text")
    ).select("doc.*")


def pack_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: Source, output_dir: str | None = None
) -> DataFrame:
    """Write the token files and return each document's location and a checksum of its token ids.

    Texts are encoded without truncation, and an empty text yields only the end-of-document token. Every row is
    written, including duplicates. Ties on id are ordered by a hash of the text, and null ids sort last.
    Other columns are ignored.
    """
    return jobs.export_tokens(docs, output_dir)


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", keep_uncontaminated),
    ("mixing", mix_to_weights),
    ("token_files", pack_tokens),
]


def run(
    spark: SparkSession, sf_dir: Source, output_dir: str | None = None
) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each result as Parquet.

    Token files are written to ``output_dir``, or to a new directory under ``spark.checkpoint.dir``.
    """
    docs = read_raw_table(spark, sf_dir, "documents")
    *filter_stages, (_, export_stage) = STAGES
    for _, stage in filter_stages:
        docs = settle(stage(spark, docs, sf_dir))
    return settle(export_stage(spark, docs, sf_dir, output_dir))
