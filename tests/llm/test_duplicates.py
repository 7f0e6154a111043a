"""Test Jaccard and embedding deduplication against a brute-force all-pairs comparison."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr

from shelfcast.llm import embedding_dedup, jaccard, links
from shelfcast.llm.components import connected_components
from shelfcast.llm.embedding_dedup import find_embedding_duplicates
from shelfcast.llm.shingles import count_overlaps
from shelfcast.llm.words import WHITESPACE, TokenizedTexts
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    to_sorted_tuples,
    replace_random_words,
    generate_text,
    add_conflicting_columns,
)

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def get_component_min_ids(ids: list, adjacency: np.ndarray) -> list:
    """Return the smallest non-null ID in the connected component of each adjacency matrix row."""
    labels = np.arange(len(ids))
    while (
        (
            min_labels := np.where(adjacency, labels, labels[:, None]).min(
                axis=1, initial=len(ids)
            )
        )
        < labels
    ).any():
        labels = np.minimum(labels, min_labels)
    members = {
        label: [
            ids[row] for row in np.flatnonzero(labels == label) if ids[row] is not None
        ]
        for label in labels
    }
    return [min(members[label], default=None) for label in labels]


def all_pairs_jaccard(
    rows: list[tuple], shingle_size: int = 5, threshold_percent: int = 75
) -> list[tuple]:
    tokenized = [(text or "").encode().lower().split() for _, text in rows]
    shingle_sets = [
        {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }
        for words in tokenized
    ]
    overlaps = np.array([[len(a & b) for b in shingle_sets] for a in shingle_sets])
    sizes = overlaps.diagonal()
    adjacency = (overlaps > 0) & (
        100 * overlaps >= threshold_percent * (sizes + sizes[:, None] - overlaps)
    )
    np.fill_diagonal(adjacency, False)
    ids = [doc_id for doc_id, _ in rows]
    return list(
        zip(
            ids,
            sizes.tolist(),
            get_component_min_ids(ids, adjacency),
            adjacency.sum(axis=1).tolist(),
        )
    )


def make_near_duplicate_texts() -> list[str]:
    """Generate near-threshold duplicates, a long chain, a large cluster, shared passages and truncated texts."""
    rng = random.Random(2)
    base_texts = [generate_text(rng, rng.randint(8, 150)) for _ in range(25)]
    chain_words = generate_text(rng, 400).split()
    cluster_text = generate_text(rng, 120)
    passage = generate_text(rng, 90)
    texts = [
        replace_random_words(rng, base_text, rng.randint(0, 4))
        for base_text in base_texts
        for _ in range(4)
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 10)]
    texts += [
        replace_random_words(rng, cluster_text, rng.randint(0, 3)) for _ in range(120)
    ]
    texts += [f"{passage} {generate_text(rng, rng.randint(1, 40))}" for _ in range(60)]
    texts += [
        " ".join(f"w{i}" for i in range(length)) for length in (19, 24, 33, 34, 44, 58)
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("size", "percent", "probe_every"), [(5, 75, 128), (5, 75, 1), (2, 40, 4)]
)
def test_jaccard_join_matches_brute_force(
    spark, monkeypatch, size, percent, probe_every
):
    monkeypatch.setattr(jaccard, "PROBE_EVERY", probe_every)
    monkeypatch.setattr(jaccard, "BUCKET_ENTRIES", 1500)
    rows = list(enumerate(make_near_duplicate_texts()))
    result_df = jaccard.find_jaccard_duplicates(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA),
        size,
        percent / 100,
        block_entries=2000,
    )
    assert to_sorted_tuples(result_df) == to_sorted_tuples(
        all_pairs_jaccard(rows, size, percent)
    )


def test_equivalent_documents_are_compared_once_and_keep_all_links(spark, monkeypatch):
    rng = random.Random(14)
    linked_base, bridged_base, unlinked_base = (
        generate_text(rng, 44) for _ in range(3)
    )

    def make_variants(text: str, tag: str, num_suffix_words: int) -> list[str]:
        return [
            " ".join([text, *(f"{tag}{i}-{j}" for j in range(num_suffix_words))])
            for i in range(60)
        ]

    # Variants that differ only by a unique suffix: linked to each other, only to their base text, or not at all.
    texts = [
        *make_variants(linked_base, "a", 1),
        *make_variants(linked_base, "b", 3),
        *make_variants(bridged_base, "c", 10),
        *make_variants(unlinked_base, "d", 10),
    ]
    rows = list(enumerate([*texts, *texts[::7], bridged_base]))
    compared_row_counts = []
    original_compare_tiles = links.compare_tiles

    def compare_tiles_spy(blocks, *args):
        compared_row_counts.append(blocks.count())
        return original_compare_tiles(blocks, *args)

    monkeypatch.setattr(links, "compare_tiles", compare_tiles_spy)
    result_df = jaccard.find_jaccard_duplicates(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA)
    )
    assert to_sorted_tuples(result_df) == to_sorted_tuples(all_pairs_jaccard(rows))
    assert compared_row_counts == [5]


def test_large_cluster_is_deduplicated_exactly_without_comparing_all_block_pairs(
    spark, monkeypatch
):
    rng = random.Random(17)
    base_text = generate_text(rng, 200)
    num_cluster_blocks = 60
    rows = list(
        enumerate(
            [
                *make_near_duplicate_texts(),
                *(
                    replace_random_words(rng, base_text, 2)
                    for _ in range(8 * num_cluster_blocks)
                ),
            ]
        )
    )
    tile_counts = []
    original_compare_tiles = links.compare_tiles

    def compare_tiles_spy(blocks, tiles, find_pairs):
        tile_counts.append(tiles.count())
        return original_compare_tiles(blocks, tiles, find_pairs)

    monkeypatch.setattr(links, "compare_tiles", compare_tiles_spy)
    monkeypatch.setattr(jaccard, "BLOCK_ROWS", 8)
    monkeypatch.setattr(jaccard, "CROWD_BLOCKS", 4)
    deduplicated_df = jaccard.drop_near_duplicates(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA)
    )
    assert to_sorted_tuples(deduplicated_df.select("doc_id")) == to_sorted_tuples(
        {(component_id,) for _, _, component_id, _ in all_pairs_jaccard(rows)}
    )
    assert len(tile_counts) == 2 and sum(tile_counts) < num_cluster_blocks**2 / 8


def test_components_without_link_counts_are_exact_for_cluster_spanning_many_blocks(
    spark, monkeypatch
):
    rng = random.Random(18)
    base_text = generate_text(rng, 200)
    original_spanning_tiles = links.spanning_tiles
    block_counts = []
    rows = list(
        enumerate(
            [
                *make_near_duplicate_texts(),
                *(
                    replace_random_words(rng, base_text, rng.randint(1, 7))
                    for _ in range(400)
                ),
            ]
        )
    )
    monkeypatch.setattr(
        links,
        "spanning_tiles",
        lambda blocks: block_counts.append(blocks.count())
        or original_spanning_tiles(blocks),
    )
    monkeypatch.setattr(jaccard, "BLOCK_ROWS", 3)
    result_df = jaccard.find_jaccard_duplicates(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA), count_links=False
    )
    assert to_sorted_tuples(result_df) == to_sorted_tuples(
        row[:3] for row in all_pairs_jaccard(rows)
    )
    assert block_counts[0] > jaccard.CROWD_BLOCKS


def make_edge_case_documents() -> list[tuple]:
    long_text = generate_text(random.Random(3), 120_000)
    return [
        *[(1, None), (2, None), (3, ""), (4, " \t\n")],
        *[(5, "One two"), (6, "one\n TWO"), (7, "two one"), (8, "É"), (9, "é")],
        *[
            (10, long_text),
            (11, f"{long_text} and an ending"),
            (12, long_text[: len(long_text) // 2]),
        ],
        *[
            (13, "repeated row"),
            (13, "repeated row"),
            (13, "another text"),
            (None, "one two"),
            (None, "no id"),
        ],
    ]


def test_jaccard_dedup_handles_edge_case_documents(spark):
    docs = add_conflicting_columns(
        spark.createDataFrame(make_edge_case_documents(), DOCUMENT_SCHEMA),
        "node",
        "rank",
        "component_id",
    )
    assert to_sorted_tuples(jaccard.find_jaccard_duplicates(docs)) == to_sorted_tuples(
        all_pairs_jaccard(make_edge_case_documents())
    )


def test_drop_near_duplicates_keeps_one_row_per_component_and_all_columns(spark):
    docs = add_conflicting_columns(
        spark.createDataFrame(make_edge_case_documents(), DOCUMENT_SCHEMA),
        "rank",
        "row",
        "a.b",
    )
    deduplicated_df = jaccard.drop_near_duplicates(docs)
    assert (
        deduplicated_df.columns == docs.columns
        and "cast("
        not in deduplicated_df._jdf.queryExecution().executedPlan().toString()
    )
    assert to_sorted_tuples(deduplicated_df.select("doc_id")) == to_sorted_tuples(
        zip([1, 2, 3, 4, 5, 7, 8, 9, 10, 12, 13, 13, None])
    )


def test_word_hashes_are_equal_iff_lowercased_words_are_equal():
    words = [
        "x" * length + suffix
        for length in range(80)
        for suffix in ("", "\0", "y", "Y")
        if length or suffix
    ]
    hashes = (
        TokenizedTexts.of(pa.array([" ".join(words), *words]), WHITESPACE)
        .hashes()
        .tolist()
    )
    assert (
        len(set(zip(map(str.lower, words * 2), hashes)))
        == len(set(hashes))
        == len(set(map(str.lower, words)))
    )


def test_count_overlaps_handles_rare_and_frequent_shingles():
    rng = random.Random(4)
    left, right = (
        [{int(rng.paretovariate(0.4)) for _ in range(60)} for _ in range(num_rows)]
        for num_rows in (70, 45)
    )
    shingle_arrays = [
        pa.array([[value % 2**62 for value in row] for row in side])
        for side in (left, right)
    ]
    assert count_overlaps(*shingle_arrays).tolist() == [
        [len(a & b) for b in right] for a in left
    ]


def test_connected_components_of_shuffled_path_and_star_graphs(spark):
    path = random.Random(5).sample(range(60), 60)
    edges = [*zip(path, path[1:]), *((999, leaf) for leaf in range(100, 200)), (7, 7)]
    roots = dict(
        connected_components(
            spark.createDataFrame(edges, "node long, peer long")
        ).collect()
    )
    assert roots == dict.fromkeys(range(1, 60), 0) | dict.fromkeys(
        [*range(101, 200), 999], 100
    )


def rotate_vectors(
    rng: np.random.Generator, vectors: np.ndarray, cosines: np.ndarray
) -> np.ndarray:
    """Return random unit vectors with the given cosine similarities to the unit-length ``vectors``."""
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal -= (orthogonal * vectors).sum(axis=1, keepdims=True) * vectors
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
    return cosines[:, None] * vectors + np.sqrt(1 - cosines[:, None] ** 2) * orthogonal


def test_approximate_search_has_high_recall_near_threshold_and_no_false_positives(
    spark,
):
    rng = np.random.default_rng(6)
    base_vectors = rng.normal(size=(2400, 64))
    base_vectors /= np.linalg.norm(base_vectors, axis=1, keepdims=True)
    cluster = rotate_vectors(
        rng, np.tile(base_vectors[-1], (400, 1)), rng.uniform(0.96, 1, 400)
    )
    vectors = np.concatenate(
        [
            base_vectors,
            rotate_vectors(rng, base_vectors[:2000], rng.uniform(0.945, 0.955, 2000)),
            cluster,
        ]
    )
    expected_link_counts = (vectors @ vectors.T >= 0.95).sum(axis=1) - 1

    scaled_vectors = (vectors * rng.uniform(0.1, 9, (len(vectors), 1))).tolist()
    df = spark.createDataFrame(
        pa.table({"vec_id": range(len(vectors)), "embedding": scaled_vectors})
    )
    result_pdf = (
        find_embedding_duplicates(df, block_rows=128)
        .toPandas()
        .sort_values("vec_id", ignore_index=True)
    )
    assert (result_pdf.n_links <= expected_link_counts).all()
    assert (
        result_pdf.n_links[:2000].sum()
        >= 0.95 * expected_link_counts[:2000].sum()
        > 800
    )
    assert result_pdf.n_links[-400:].sum() >= 0.95 * expected_link_counts[-400:].sum()
    assert (
        result_pdf.component_id[2400:4400]
        == np.arange(2000) + 2400 * (result_pdf.n_links[2400:4400] == 0)
    ).all()
    assert (
        set(result_pdf.component_id[-400:]) == {2399}
        and (result_pdf.kept == (result_pdf.vec_id == result_pdf.component_id)).all()
    )


def run_embedding_groups(spark, vectors: np.ndarray, **options):
    df = spark.createDataFrame(
        pa.table({"vec_id": range(len(vectors)), "embedding": vectors.tolist()})
    )
    return (
        find_embedding_duplicates(df, **options)
        .toPandas()
        .sort_values("vec_id", ignore_index=True)
    )


def test_large_cluster_of_distinct_near_duplicates_keeps_all_links(spark):
    rng, cluster_size = np.random.default_rng(7), 6667
    base_vectors = rng.normal(size=(20_000 - cluster_size, 64))
    base_vectors /= np.linalg.norm(base_vectors, axis=1, keepdims=True)
    cluster = rotate_vectors(
        rng,
        np.tile(base_vectors[0], (cluster_size, 1)),
        rng.uniform(0.97, 0.9999, cluster_size),
    )
    vectors = np.concatenate([base_vectors, cluster])
    expected_link_counts = np.concatenate(
        [(batch @ vectors.T >= 0.95).sum(axis=1) - 1 for batch in np.split(vectors, 40)]
    )

    result_pdf = run_embedding_groups(spark, vectors)
    assert (
        result_pdf.n_links.sum() == expected_link_counts.sum()
        and (result_pdf.n_links == expected_link_counts).all()
    )
    assert result_pdf.component_id.tolist() == [
        *range(len(base_vectors)),
        *[0] * cluster_size,
    ]


@pytest.fixture
def multiplied(monkeypatch) -> list[float]:
    """Record the number of candidate pairs in the tiles of each embedding search."""
    pair_counts = []
    original_compare_tiles = embedding_dedup._compare_tiles

    def compare_tiles_spy(tiles, *args):
        count_exprs = expr("count_if(block = left) AS n"), expr("count(*) AS m")
        tile_sizes_df = tiles.groupBy("cell", "left", "right").agg(*count_exprs)
        pair_counts.append(
            tile_sizes_df.selectExpr(
                "sum(if(left = right, n * (n - 1) / 2, n * (m - n)))"
            ).first()[0]
        )
        return original_compare_tiles(tiles, *args)

    monkeypatch.setattr(embedding_dedup, "_compare_tiles", compare_tiles_spy)
    return pair_counts


@pytest.mark.parametrize("threshold", [0.8, 0.995])
def test_distant_cells_are_pruned_without_losing_links(spark, multiplied, threshold):
    vectors = np.random.default_rng(8).normal(size=(1500, 3))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = vectors @ vectors.T >= threshold
    np.fill_diagonal(adjacency, False)
    result_pdf = run_embedding_groups(spark, vectors, threshold=threshold, block_rows=8)
    assert result_pdf.n_links.tolist() == adjacency.sum(axis=1).tolist()
    assert result_pdf.component_id.tolist() == get_component_min_ids(
        list(range(len(vectors))), adjacency
    )
    assert multiplied[0] < 0.7 * len(vectors) ** 2 / 2


@pytest.mark.parametrize("spread", [None, 0.7], ids=["even", "topics"])
def test_approximate_search_prunes_most_pairs_with_high_recall_near_threshold(
    spark, multiplied, spread
):
    rng = np.random.default_rng(9)
    num_duplicates = 5000
    base_vectors = rng.normal(size=(45_000, 64))
    base_vectors /= np.linalg.norm(base_vectors, axis=1, keepdims=True)
    if spread:
        base_vectors = rotate_vectors(
            rng,
            base_vectors[rng.integers(200, size=len(base_vectors))],
            np.full(len(base_vectors), spread),
        )
    vectors = np.concatenate(
        [
            base_vectors,
            rotate_vectors(
                rng,
                base_vectors[:num_duplicates],
                rng.uniform(0.9501, 0.952, num_duplicates),
            ),
        ]
    )
    batches = np.split(vectors[:num_duplicates], 20)
    expected_link_counts = np.concatenate(
        [(batch @ vectors.T >= 0.95).sum(axis=1) - 1 for batch in batches]
    )

    link_counts = run_embedding_groups(spark, vectors).n_links[:num_duplicates]
    assert (
        link_counts <= expected_link_counts
    ).all() and link_counts.sum() >= 0.95 * expected_link_counts.sum()
    assert multiplied[0] < 0.1 * len(vectors) ** 2 / 2


def test_exact_search_finds_all_links_and_threshold_is_inclusive(spark):
    rng = np.random.default_rng(10)
    base_vectors = rng.normal(size=(1500, 64))
    base_vectors /= np.linalg.norm(base_vectors, axis=1, keepdims=True)
    vectors = np.concatenate(
        [
            base_vectors,
            rotate_vectors(
                rng, base_vectors, rng.uniform(0.949, 0.951, len(base_vectors))
            ),
        ]
    )
    expected_link_counts = (vectors @ vectors.T >= 0.95).sum(axis=1) - 1
    # The second vector has norm 20, so the pair's cosine similarity is exactly 19 / 20.
    threshold_pair = np.pad([[1, 0, 0, 0, 0], [19, 5, 3, 2, 1]], ((0, 0), (0, 59)))
    result_pdf = run_embedding_groups(
        spark, np.concatenate([vectors, threshold_pair]), exact=True
    )
    assert result_pdf.n_links.tolist() == [*expected_link_counts, 1, 1]


def test_embedding_dedup_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 0.0],
    ]
    rows = [
        *enumerate(invalid_vectors),
        *[
            (10, [1.0, 0.0]),
            (10, [1.0, 0.0]),
            (11, [1e300, 3e299]),
            (12, [1e-300, 6e-301]),
            (None, [1.0, -0.2]),
        ],
        *[(20, [-1.0, 0.0]), (30, [1.0, 0.0, 0.0]), (31, [2.0, 0.1, 0.0])],
    ]
    result_df = find_embedding_duplicates(
        add_conflicting_columns(
            spark.createDataFrame(rows, VECTOR_SCHEMA), "node", "cell", "kept"
        )
    )
    assert to_sorted_tuples(result_df) == to_sorted_tuples(
        [
            *((vec_id, 0, vec_id, True) for vec_id in range(len(invalid_vectors))),
            *[
                (10, 3, 10, True),
                (10, 3, 10, True),
                (11, 3, 10, False),
                (12, 1, 10, False),
                (None, 2, 10, False),
            ],
            *[(20, 0, 20, True), (30, 1, 30, True), (31, 1, 30, False)],
        ]
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        jaccard.find_jaccard_duplicates(
            spark.createDataFrame([], DOCUMENT_SCHEMA)
        ).count()
        == 0
    )
    assert (
        find_embedding_duplicates(spark.createDataFrame([], VECTOR_SCHEMA)).count() == 0
    )
