"""Test the jobs on the sample tables: against reference SQL, on held-out labels and as an end-to-end pipeline."""

import random
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, when

import corpus_pipeline
from shelfcast.llm import definitions, jobs
from shelfcast.llm.scratch import settle
from shelfcast.llm.training import is_in_fold
from tests.comparison import assert_same_rows, run_sql
from tests.llm.corpus import (
    to_sorted_tuples,
    replace_random_words,
    generate_text,
    add_conflicting_columns,
)


@pytest.fixture(scope="module")
def tables(data_root):
    return data_root / "sf0.01"


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (jobs.near_duplicate_groups, definitions.NEAR_DUPLICATE_GROUPS_SQL),
        (jobs.benchmark_overlap, definitions.BENCHMARK_OVERLAP_SQL),
        (jobs.filter_interactions, definitions.FILTER_INTERACTIONS_SQL),
    ],
    ids=["near_duplicate_groups", "benchmark_overlap", "filter_interactions"],
)
def test_job_matches_reference_sql(spark, tables, job, statement):
    inputs = {
        name: pq.read_table(tables / f"{name}.parquet")
        for name in ("documents", "benchmark", "labels")
    }
    assert_same_rows(job(spark, tables).toArrow(), run_sql(tables, statement, **inputs))


@pytest.mark.parametrize(
    ("job", "label", "fold", "accuracy"),
    [
        (jobs.quality_scores, "quality", (5, 0), 0.97),
        (jobs.toxicity_scores, "toxic", (3, 1), 0.93),
    ],
    ids=["quality", "toxicity"],
)
def test_predicts_held_out_labels_without_leakage(
    spark, tables, tmp_path, job, label, fold, accuracy
):
    labels_df = spark.read.parquet(str(tables / "labels.parquet"))
    scores_pdf = job(spark, tables).toPandas().sort_values("doc_id", ignore_index=True)
    assert scores_pdf.held_out.tolist() == [
        zlib.crc32(b"%d" % doc_id) % fold[0] == fold[1] for doc_id in scores_pdf.doc_id
    ]
    held_out_pdf = scores_pdf[scores_pdf.held_out].merge(labels_df.toPandas())
    assert (held_out_pdf.predicted == held_out_pdf[label]).mean() >= accuracy

    flipped_label = when(is_in_fold(*fold), 1 - col(label)).otherwise(col(label))
    labels_df.withColumn(label, flipped_label).write.parquet(str(tmp_path / "labels"))
    rescored_df = job(
        spark,
        {"documents": tables / "documents.parquet", "labels": tmp_path / "labels"},
    )
    assert rescored_df.toPandas().sort_values("doc_id").score.tolist() == pytest.approx(
        scores_pdf.score.tolist(), abs=1e-5
    )


def test_predicts_held_out_languages_without_leakage(spark, tables, tmp_path):
    docs = spark.read.parquet(str(tables / "documents.parquet"))
    masked_df = docs.withColumn(
        "lang", when(is_in_fold(4, 2), "hidden").otherwise(col("lang"))
    )
    masked_df.write.parquet(str(tmp_path / "documents"))
    result_pdf = (
        jobs.document_languages(spark, tmp_path)
        .toPandas()
        .merge(docs.select("doc_id", "lang").toPandas())
    )
    assert (
        "hidden" not in set(result_pdf.lang_pred)
        and (result_pdf.lang_pred == result_pdf.lang)[result_pdf.held_out].mean()
        >= 0.98
    )


def test_default_mix_matches_domain_weights(spark, tables):
    tokens_by_domain = (
        jobs.source_mix(spark, tables).toPandas().groupby("domain").n_tokens.sum()
    )
    assert (tokens_by_domain / tokens_by_domain.sum()).to_dict() == pytest.approx(
        jobs.TRAINING_MIX.levels[0].weights, abs=0.03
    )


def test_each_pipeline_stage_drops_expected_rows(spark, tmp_path, encode):
    rng = random.Random(16)
    clean_texts = [generate_text(rng, 120) for _ in range(150)]
    question = generate_text(rng, 30)
    texts_by_kind = {
        "clean": [*clean_texts, generate_text(rng, 20_000)],
        "junk": [generate_text(rng, 50).replace(" ", "### ") for _ in range(40)],
        "copy": [
            *clean_texts[:5],
            *(replace_random_words(rng, text, 1) for text in clean_texts[3:9]),
        ],
        "leak": [
            f"{generate_text(rng, 100)} {question} {generate_text(rng, 50)}"
            for _ in range(4)
        ],
        "blank": [None, ""],
    }
    labelled_texts = [
        (kind, text) for kind, texts in texts_by_kind.items() for text in texts
    ]
    rows = [
        (i, text, ["en", None][i % 2], f"src{i % 3}", kind)
        for i, (kind, text) in enumerate(labelled_texts)
    ]
    rows += [rows[20], (None, generate_text(rng, 40), "de", None, "clean")]
    docs = spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string, kind string"
    )
    docs = add_conflicting_columns(docs, "score", "domain", "doc", "epoch", "rank")
    docs.selectExpr("doc_id", "int(kind != 'junk') AS quality").write.parquet(
        str(tmp_path / "labels")
    )
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(
        str(tmp_path / "benchmark")
    )

    results = [docs]
    for _, stage in corpus_pipeline.STAGES:
        results.append(settle(stage(spark, results[-1], tmp_path)))
    _, high_quality_df, deduplicated_df, decontaminated_df, mixed_df, packed_df = (
        results
    )
    assert to_sorted_tuples(high_quality_df) == to_sorted_tuples(
        docs.where("kind != 'junk'")
    )
    assert to_sorted_tuples(deduplicated_df) == to_sorted_tuples(
        high_quality_df.where("kind != 'copy'").distinct()
    )
    assert to_sorted_tuples(decontaminated_df) == to_sorted_tuples(
        deduplicated_df.where("kind != 'leak'")
    )
    assert (
        mixed_df.columns == docs.columns
        and mixed_df.exceptAll(decontaminated_df).count() == 0
    )
    num_selected_words, num_available_words = (
        sum(len((row.text or "").split()) for row in df.collect())
        for df in (mixed_df, decontaminated_df)
    )
    assert 0.8 * num_available_words <= num_selected_words < num_available_words
    encoded_docs = [
        (row.doc_id, np.array([*encode(row.text), 0], "<u4"))
        for row in mixed_df.collect()
    ]
    assert to_sorted_tuples(packed_df.drop("start")) == to_sorted_tuples(
        (doc_id, len(token_ids), zlib.crc32(token_ids))
        for doc_id, token_ids in encoded_docs
    )


def test_pipeline_handles_empty_input(spark, tables, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        pq.write_table(
            pq.read_table(tables / f"{name}.parquet")[:0], tmp_path / f"{name}.parquet"
        )
    packed_df = corpus_pipeline.run(spark, tmp_path)
    assert (
        packed_df.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
        and packed_df.count() == 0
    )
