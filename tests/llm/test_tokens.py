"""Tests that token counts and token files match the result of tokenizing each full text directly."""

import io
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import AnalysisException

from shelfcast.llm import tokenizing
from shelfcast.llm.token_counts import (
    length_histogram,
    length_quantiles,
    truncation_totals,
    with_token_count,
)
from shelfcast.llm.token_files import (
    TokenFile,
    TokenFileWriter,
    required_bits,
    pack_ids,
    unpack_ids,
)
from shelfcast.llm.token_shards import (
    read_manifest,
    read_token_shards,
    write_token_shards,
)
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    to_sorted_tuples,
    generate_text,
    add_conflicting_columns,
)

# Synthetic fragments that exercise edge cases in tokenizer splitting.
FRAGMENTS = [
    *"ab.,'séíЖà×7日🙂 \n\t\r\x00\x1c\x85\xa0\u2003\u3000",
    "  ",
    "'ll",
    " the",
    "...",
    "<|endoftext|>",
]


def make_edge_case_texts() -> list[str | None]:
    rng = random.Random(1)
    return [
        None,
        "",
        " ",
        "same",
        "same",
        generate_text(rng, 150_000),
        *(generate_text(rng, rng.randrange(40)) for _ in range(60)),
    ]


@pytest.mark.parametrize("file", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_piecewise_encoding_matches_full_text_encoding(
    spark, tokenizer_folder, monkeypatch, file
):
    monkeypatch.setattr(tokenizing, "MEMORY_BYTES", 100_000)
    encoder = tokenizing.load_encoder(spark, str(tokenizer_folder / file))
    tokenizer = tokenizing.Tokenizer.from_file(str(tokenizer_folder / file))
    rng = random.Random(0)
    for _ in range(8):
        texts = [
            "".join(rng.choices(FRAGMENTS, k=rng.randrange(25))) for _ in range(500)
        ]
        ids, offsets = encoder(pa.array(["skipped", *texts])[1:])
        expected = [
            encoding.ids
            for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
        ]
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected
    assert encoder(pa.array([None, ""]))[1].tolist() == [0, 0, 0]


def test_histogram_quantiles_and_truncation_totals_match_numpy(spark, encode):
    texts = make_edge_case_texts()
    lengths = np.array([len(encode(text)) for text in texts])
    docs = add_conflicting_columns(
        spark.createDataFrame([(None, text) for text in texts], DOCUMENT_SCHEMA),
        "n_tokens",
        "docs",
    )
    histogram = length_histogram(with_token_count(docs))
    rows = histogram.collect()
    assert {row.n_tokens: row.n_docs for row in rows} == Counter(lengths.tolist())
    for row in rows:
        tail_lengths = lengths[lengths >= row.n_tokens]
        assert (row.docs_at_least, row.tokens_at_least) == (
            len(tail_lengths),
            tail_lengths.sum(),
        )
        assert row.truncated_tokens == np.minimum(lengths, row.n_tokens).sum()
        assert row.share_at_most == (lengths <= row.n_tokens).mean()
        assert (row.total_docs, row.total_tokens) == (len(lengths), lengths.sum())

    quantiles = [0, 0.1, 0.5, 0.99, 1]
    limits = [*range(130), 10**9]
    assert dict(length_quantiles(histogram, quantiles).collect()) == {
        q: np.quantile(lengths, q, method="inverted_cdf") for q in quantiles
    }
    assert sorted(truncation_totals(histogram, limits).collect()) == [
        (
            limit,
            (lengths > limit).sum(),
            np.minimum(lengths, limit).sum(),
            np.maximum(lengths - limit, 0).sum(),
        )
        for limit in limits
    ]


def test_invalid_utf8_bytes_count_as_replacement_characters(spark, encode):
    # Synthetic text with a deliberately invalid UTF-8 byte.
    docs = spark.range(1).selectExpr("cast(x'61FF62' AS string) AS text")
    assert with_token_count(docs).select("n_tokens").first()[0] == len(
        encode("a\ufffdb")
    )


@pytest.mark.parametrize("bits", [1, 3, 8, 15, 16, 17, 31, 32])
def test_token_file_round_trips_arbitrary_ranges(bits):
    rng = np.random.default_rng(bits)
    lengths = np.array([0, 1, 250, 37, 0, 112])
    ids = rng.integers(0, 1 << bits, lengths.sum(), dtype=np.uint32)
    assert (
        len(pack_ids(ids, bits)) == len(ids) * bits // 8
        and (unpack_ids(pack_ids(ids, bits), bits, len(ids)) == ids).all()
    )

    stream = io.BytesIO()
    writer = TokenFileWriter(stream, bits, block_tokens=37)
    writer.add(pa.array([5, None, -7]), ids[:251], lengths[:3])
    writer.add(pa.array([5, 8, 9]), ids[251:], lengths[3:])
    assert writer.finish() == (6, len(ids))
    token_file = TokenFile(pa.BufferReader(stream.getvalue()))
    assert (
        token_file.doc_ids.to_pylist() == [5, None, -7, 5, 8, 9]
        and (token_file.document(3) == ids[251:288]).all()
    )
    for start, stop in np.sort(rng.integers(0, len(ids) + 1, (200, 2))):
        assert token_file.tokens(start, stop).tolist() == ids[start:stop].tolist()


def test_bit_widths_are_minimal_and_invalid_input_is_rejected():
    assert [
        required_bits(max_id) for max_id in (0, 1, 2, 255, 256, 50_256, 65_536)
    ] == [1, 1, 2, 8, 9, 16, 17]
    assert pack_ids(np.array([1, 2, 7]), 3) == bytes([0b11_010_001, 0b1])
    with pytest.raises(ValueError, match="does not fit"):
        pack_ids(np.array([8]), 3)
    with pytest.raises(ValueError, match="not a complete"):
        TokenFile(pa.BufferReader(b"cut short"))


def test_shards_contain_all_rows_sorted_by_doc_id(spark, encode, tmp_path):
    rows = [(7 * i % 67 - 9, text) for i, text in enumerate(make_edge_case_texts())]
    rows += [(3, "tie"), (3, "tie"), (None, "x")]
    docs = add_conflicting_columns(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA), "start", "shard"
    )
    output_dir = str(tmp_path / "a corpus")
    write_token_shards(docs, output_dir, shards=5)
    shard_rows = sorted(
        read_token_shards(spark, output_dir).collect(), key=lambda row: row.start
    )

    actual = [
        (row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in shard_rows
    ]
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        (doc_id, [*encode(text), 0]) for doc_id, text in rows
    )
    assert [row.doc_id for row in shard_rows] == [
        *sorted(doc_id for doc_id, _ in rows[:-1]),
        None,
    ]
    assert [row.start for row in shard_rows] == [
        0,
        *np.cumsum([len(ids) for _, ids in actual])[:-1],
    ]
    first_shard = read_manifest(spark, output_dir).orderBy("start").first()
    with pa.memory_map(f"{output_dir}/{first_shard.file}") as source:
        assert (
            TokenFile(source).bits == 16
            and TokenFile(source).document(0).tolist() == actual[0][1]
        )
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_shards(docs, output_dir)


def test_empty_input_produces_empty_shards_and_histogram(spark, tmp_path):
    empty_df = spark.createDataFrame([], DOCUMENT_SCHEMA)
    write_token_shards(empty_df, str(tmp_path))
    assert (
        read_token_shards(spark, str(tmp_path)).count()
        == length_histogram(with_token_count(empty_df)).count()
        == 0
    )
