"""Detect benchmark text in training documents using suffix arrays over shards of the corpus.

Each task splits its documents into shards, builds a suffix array over each shard's words and
searches it for every benchmark suffix. No text is shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_max,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    greatest,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    unhex,
    when,
)

from shelfcast.llm import batches
from shelfcast.llm.scratch import settle
from shelfcast.llm.suffix_array import (
    SENTINEL,
    Matches,
    build_suffix_array,
    find_longest_matches,
)
from shelfcast.llm.words import NON_ALPHANUMERIC, TokenizedTexts
from shelfcast.operators.ranking import with_running_totals
from shelfcast.operators.tables import union_all, with_materialized_column

# Each shard is searched for an entire benchmark block, so the shard size is raised to at least half the block's size.
SHARD_BYTES = 2_500_000
BENCHMARK_BLOCK_BYTES = 16 << 20
# A shard's buffered results are flushed once they contain this many item IDs.
ITEM_BATCH_SIZE = 1 << 18

MATCHES_TYPE = (
    "array<struct<doc_word long, length long, item_id string, item_word long>>"
)
SEARCH_RESULT_TYPE = f"n_words long, matches {MATCHES_TYPE}, item_ids array<string>"


def with_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    block_bytes: int = BENCHMARK_BLOCK_BYTES,
) -> DataFrame:
    """Annotate each document with the passages it shares with ``benchmark`` (``item_id``, ``text``).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A passage
    matches if it has at least ``window_words`` words or is an entire item. The following columns are
    added, replacing any existing columns with the same names:

    - ``matches``: the verbatim matches not contained in a longer one, in order, as ``doc_word``,
      ``length``, ``item_id`` (as a string) and ``item_word``. Positions are zero-based word offsets.
      If a passage occurs more than once in the benchmark, the smallest ID and offset are reported.
    - ``n_words``, ``n_hit`` (words covered by any match), ``longest_match``, and the sorted
      ``item_ids`` of all items that share a passage with the document.

    The benchmark is broadcast in blocks of at most ``block_bytes`` plus one item. Each block takes one
    pass over the documents, and only hits are materialized between passes. Task memory does not depend
    on how many items and documents share a passage. Null and empty texts have no words, and long texts
    are never truncated. Duplicate documents each keep their row, while duplicate items count once. An
    item with a null ID still matches but is omitted from ``item_ids``. An empty benchmark matches nothing.
    """
    if window_words < 1:
        raise ValueError("A window needs a word.")
    *other_blocks, last_block = _split_benchmark(benchmark, block_bytes)
    results = with_materialized_column(
        docs.select("text", struct("*").alias("row")),
        "found",
        _search_block(last_block, window_words),
    )
    results = results.select("text", "row", "found.*")
    if other_blocks:
        results = _merge_hits(
            results,
            union_all(
                [_find_block_hits(docs, items, window_words) for items in other_blocks]
            ),
        )

    match_cols = {
        "n_words": col("n_words"),
        "n_hit": _count_covered_words(col("matches")),
        "longest_match": coalesce(array_max("matches.length"), lit(0)),
        "item_ids": col("item_ids"),
        "matches": col("matches"),
    }
    passthrough_cols = (
        col("row")[name].alias(name)
        for name in docs.columns
        if name.lower() not in match_cols
    )
    return results.select(
        *passthrough_cols, *(column.alias(name) for name, column in match_cols.items())
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10
) -> DataFrame:
    """Return the rows of ``docs``, unchanged, for which `with_benchmark_matches` finds no match."""
    results = with_benchmark_matches(
        docs.select("text", struct("*").alias("doc")), benchmark, window_words
    )
    return results.filter(col("longest_match") == 0).select("doc.*")


def _split_benchmark(benchmark: DataFrame, block_bytes: int) -> list[DataFrame]:
    item_bytes = coalesce(octet_length("text"), lit(0)) + batches.ROW_BYTES
    items = benchmark.select(
        col("item_id").cast("string"),
        batches.valid_utf8_text(),
        item_bytes.alias("bytes"),
    ).distinct()
    num_blocks = math.ceil((items.agg(F.sum("bytes")).first()[0] or 0) / block_bytes)
    if num_blocks <= 1:
        return [items]
    items = settle(with_running_totals(items, ["item_id", "text"], ["bytes"]))
    return [
        items.filter(ceil(col("bytes_so_far") / block_bytes) == block_idx + 1)
        for block_idx in range(num_blocks)
    ]


def _encode_words(
    words: TokenizedTexts, vocabulary: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return one-based token IDs, with `SENTINEL` after each text, and the offsets of the texts.

    Out-of-vocabulary words cannot be part of a match, so they are also encoded as `SENTINEL`.
    """
    token_ids = (
        pc.add(pc.index_in(words.hashes(), pa.array(vocabulary)), 1)
        .fill_null(SENTINEL)
        .to_numpy()
    )
    return np.insert(
        token_ids.astype(np.int32), words.bounds[1:], SENTINEL
    ), words.bounds + np.arange(len(words.bounds))


@dataclass(frozen=True)
class _BenchmarkBlock:
    """A benchmark block encoded as token IDs. ``names`` holds the sorted distinct item IDs, null first."""

    vocabulary: np.ndarray
    words: np.ndarray
    bounds: np.ndarray
    names: pa.Array
    name_of: np.ndarray
    starts: np.ndarray
    shortest: np.ndarray

    @classmethod
    def of(cls, block: pa.Table, window_words: int) -> _BenchmarkBlock:
        tokenized = TokenizedTexts.of(block["text"].combine_chunks(), NON_ALPHANUMERIC)
        vocabulary = np.unique(tokenized.hashes())
        word_counts = np.diff(tokenized.bounds)
        words, offsets = _encode_words(tokenized, vocabulary)
        item_ids = pa.concat_arrays(
            [
                pa.nulls(1, block["item_id"].type),
                block["item_id"].unique().drop_null().sort(),
            ]
        )
        id_indices = pc.index_in(block["item_id"], item_ids).to_numpy()
        order = np.lexsort(
            (batches.concat_ranges(0, word_counts), np.repeat(id_indices, word_counts))
        )
        starts = batches.concat_ranges(offsets[:-1], word_counts)[order].astype(
            np.int32
        )
        min_lengths = np.repeat(
            np.minimum(word_counts, window_words), word_counts + 1
        ).astype(np.int32)
        return cls(
            vocabulary, words, offsets, item_ids, id_indices, starts, min_lengths
        )

    def search(self, texts: pa.Array) -> Iterator[pa.Array]:
        """Search a shard and yield batches with one `SEARCH_RESULT_TYPE` struct per text."""
        words, offsets = _encode_words(
            TokenizedTexts.of(texts, NON_ALPHANUMERIC), self.vocabulary
        )
        suffixes = build_suffix_array(words)
        matches = find_longest_matches(
            words, suffixes, self.words, self.starts, self.shortest
        )
        results = pa.record_batch(
            {
                "n_words": np.diff(offsets) - 1,
                "matches": self._outermost(matches, offsets),
            }
        )
        buffer, num_ids = [], 0
        for num_texts, id_indices in enumerate(
            self._names_by_text(matches.windows, suffixes, offsets), start=1
        ):
            buffer.append(id_indices)
            num_ids += len(id_indices)
            if num_ids >= ITEM_BATCH_SIZE or num_texts == len(texts):
                item_ids = batches.to_list_array(
                    self.names.take(np.concatenate(buffer)),
                    batches.lengths_to_offsets(list(map(len, buffer))),
                )
                yield results[num_texts - len(buffer) : num_texts].append_column(
                    "item_ids", item_ids
                ).to_struct_array()
                buffer, num_ids = [], 0

    def _outermost(self, matches: Matches, offsets: np.ndarray) -> pa.Array:
        """Return each text's maximal matches, meaning those that end after every earlier match."""
        starts = np.flatnonzero(matches.lengths)
        starts = starts[
            np.diff(np.maximum.accumulate(starts + matches.lengths[starts]), prepend=0)
            > 0
        ]
        text_idx = _find_row_indices(offsets, starts)
        item_idx = _find_row_indices(self.bounds, matches.sources[starts])
        fields = {
            "doc_word": starts - offsets[text_idx],
            "length": matches.lengths[starts],
            "item_id": self.names.take(self.name_of[item_idx]),
            "item_word": matches.sources[starts] - self.bounds[item_idx],
        }
        return batches.to_list_array(
            pa.record_batch(fields).to_struct_array(), np.searchsorted(starts, offsets)
        )

    def _names_by_text(
        self, windows: np.ndarray, suffixes: np.ndarray, offsets: np.ndarray
    ) -> Iterator[np.ndarray]:
        """For each text, yield the indices of the item IDs it shares a window with. Identical ID sets are stored once."""
        starts, widths, low, high = windows
        id_indices = self.name_of[_find_row_indices(self.bounds, starts)]
        window_keys = widths * len(suffixes) + low
        order = np.lexsort((id_indices, window_keys))
        order = order[
            batches.find_run_offsets(window_keys[order], id_indices[order])[:-1]
        ]
        window_offsets = batches.find_run_offsets(window_keys[order])
        set_lookup = {}
        window_set_idx = [
            set_lookup.setdefault(id_set.tobytes(), len(set_lookup))
            for id_set in np.split(id_indices[order], window_offsets)[1:-1]
        ]
        id_sets = [
            np.frombuffer(serialized, id_indices.dtype) for serialized in set_lookup
        ]

        distinct_windows = order[window_offsets[:-1]]
        occurrences = high[distinct_windows] - low[distinct_windows]
        text_idx = _find_row_indices(
            offsets, suffixes[batches.concat_ranges(low[distinct_windows], occurrences)]
        )
        text_idx, set_idx = np.divmod(
            np.unique(
                text_idx * len(id_sets)
                + np.repeat(np.array(window_set_idx, int), occurrences)
            ),
            len(id_sets),
        )
        set_offsets = np.searchsorted(text_idx, np.arange(len(offsets))).tolist()

        @lru_cache(maxsize=16)
        def union_id_sets(*indices: int) -> np.ndarray:
            return np.unique(np.concatenate([[0], *(id_sets[i] for i in indices)]))[1:]

        return (
            union_id_sets(*set_idx[start:stop].tolist())
            for start, stop in zip(set_offsets, set_offsets[1:])
        )


def _find_row_indices(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    return np.searchsorted(offsets, positions, "right") - 1


def _search_block(items: DataFrame, window_words: int) -> Column:
    """Return a `SEARCH_RESULT_TYPE` column that matches ``text`` against one block of benchmark items."""
    block = items.select("item_id", "text").toArrow()
    broadcast_block = items.sparkSession.sparkContext.broadcast(
        vars(_BenchmarkBlock.of(block, window_words))
    )

    def search_shard(texts):
        return _BenchmarkBlock(**broadcast_block.value).search(texts)

    return batches.apply_sharded_text_udf(
        search_shard, SEARCH_RESULT_TYPE, max(SHARD_BYTES, block["text"].nbytes // 2)
    )


def _text_digest() -> Column:
    return unhex(sha2(coalesce("text", lit("")), 256))


def _find_block_hits(docs: DataFrame, items: DataFrame, window_words: int) -> DataFrame:
    """Materialize one block's search results for the texts with a match, keyed by text digest."""
    hits = with_materialized_column(
        docs.select("text"), "found", _search_block(items, window_words)
    ).filter(size("found.matches") > 0)
    return settle(
        hits.select(_text_digest().alias("digest"), "found").dropDuplicates(["digest"])
    )


def _merge_hits(results: DataFrame, hits: DataFrame) -> DataFrame:
    """Merge the materialized hits from other blocks into ``matches`` and ``item_ids``."""

    def append_if_maximal(acc: Column, entry: Column) -> Column:
        match = entry["match"]
        previous = try_element_at(acc, lit(-1))
        is_contained = (
            match["doc_word"] + match["length"]
            <= previous["doc_word"] + previous["length"]
        )
        return when(is_contained, acc).otherwise(array_append(acc, match))

    def concat_across_blocks(name: str) -> Column:
        return concat(name, coalesce(flatten(col("hits")[name]), array()))

    hits_by_digest = settle(
        hits.groupBy("digest").agg(collect_list("found").alias("hits"))
    )
    sortable_matches = transform(
        concat_across_blocks("matches"),
        lambda match: struct(match["doc_word"], -match["length"], match.alias("match")),
    )
    merged_cols = {
        "matches": aggregate(
            sort_array(sortable_matches), array().cast(MATCHES_TYPE), append_if_maximal
        ),
        "item_ids": sort_array(array_distinct(concat_across_blocks("item_ids"))),
    }
    return (
        results.withColumn("digest", _text_digest())
        .join(hits_by_digest, "digest", "left")
        .withColumns(merged_cols)
    )


def _count_covered_words(ordered_matches: Column) -> Column:
    def accumulate_coverage(acc: Column, match: Column) -> Column:
        end = greatest(acc["end"], match["doc_word"] + match["length"])
        new_words = end - greatest(acc["end"], match["doc_word"])
        return struct((acc["words"] + new_words).alias("words"), end.alias("end"))

    zero = lit(0).cast("long")
    return aggregate(
        ordered_matches,
        struct(zero.alias("words"), zero.alias("end")),
        accumulate_coverage,
    )["words"]
