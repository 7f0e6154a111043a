"""Reference implementations of some corpus jobs in DuckDB SQL, assuming unique IDs.

The queries favour clarity over performance. Tests compare each job's output against them.
"""

NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE
worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
    FROM documents),
shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, unnest(
        [array_to_string(words[i:i + 4], ' ') FOR i IN generate_series(1, greatest(len(words) - 4, 1))]) AS shingle
    FROM worded WHERE len(words) > 0),
sizes AS MATERIALIZED (SELECT doc_id, count(*) AS n FROM shingles GROUP BY doc_id),
shared AS (
    SELECT a.doc_id, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id GROUP BY ALL),
links AS MATERIALIZED (
    SELECT shared.doc_id, other
    FROM shared JOIN sizes a ON a.doc_id = shared.doc_id JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared.n >= 75 * (a.n + b.n - shared.n)),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT reached.doc_id, links.other FROM reached JOIN links ON links.doc_id = reached.other)
SELECT doc_id,
    coalesce((SELECT n FROM sizes WHERE sizes.doc_id = reached.doc_id), 0) AS n_shingles,
    min(other) AS component_id
FROM reached GROUP BY doc_id
"""

BENCHMARK_OVERLAP_SQL = r"""
WITH
texts AS (
    SELECT doc_id, NULL AS item_id, text FROM documents
    UNION ALL
    SELECT NULL, CAST(item_id AS VARCHAR), text FROM benchmark),
worded AS MATERIALIZED (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts),
widths AS (SELECT DISTINCT least(len(words), 10) AS width FROM worded WHERE item_id IS NOT NULL AND len(words) > 0),
windows AS MATERIALIZED (
    SELECT doc_id, item_id, width, unnest(generate_series(1, len(words) - width + 1)) AS place, unnest(
        [array_to_string(words[i:i + width - 1], ' ') FOR i IN generate_series(1, len(words) - width + 1)]) AS run
    FROM worded JOIN widths ON item_id IS NULL OR width = least(len(words), 10)),
found AS MATERIALIZED (
    SELECT d.doc_id, i.item_id, d.width, d.place, d.place - i.place AS shift
    FROM windows d JOIN windows i USING (run) WHERE d.item_id IS NULL AND i.item_id IS NOT NULL),
hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item_id)) AS items
    FROM (SELECT doc_id, item_id, unnest(range(place, place + width)) AS word FROM found) GROUP BY doc_id),
chained AS (
    SELECT *, place - row_number() OVER (PARTITION BY doc_id, item_id, shift ORDER BY place) AS chain FROM found),
matches AS (SELECT doc_id, count(*) + width - 1 AS length FROM chained GROUP BY doc_id, item_id, shift, chain, width)
SELECT doc_id,
    len(words) AS n_words,
    coalesce(hits.n_hit, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    hits.n_hit IS NOT NULL AS contaminated,
    coalesce((SELECT max(length) FROM matches WHERE matches.doc_id = worded.doc_id), 0) AS longest_match
FROM worded LEFT JOIN hits USING (doc_id) WHERE item_id IS NULL
"""

FILTER_INTERACTIONS_SQL = r"""
WITH RECURSIVE
worded AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS text,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents),
judged AS MATERIALIZED (
    SELECT part, quality, toxic, concat(
        if(len(words) < 200, 'A', ''),
        if(100 * len(list_distinct(words)) < 50 * len(words), 'B', ''),
        if(100 * len(regexp_extract_all(text, '[A-Z]')) > 3 * length(text), 'C', ''),
        if(regexp_matches(text, '[#$%&*|]'), 'D', ''),
        if(doc_id > min(doc_id) OVER (PARTITION BY text), 'E', '')) AS failed
    FROM worded LEFT JOIN labels USING (doc_id)),
letters(letter) AS (VALUES ('A'), ('B'), ('C'), ('D'), ('E')),
arranged(filter_order) AS (
    SELECT ''
    UNION ALL
    SELECT filter_order || letter FROM arranged JOIN letters ON NOT contains(filter_order, letter)),
steps AS (
    SELECT filter_order, letter, CAST(strpos(filter_order, letter) AS INTEGER) AS step
    FROM arranged JOIN letters ON length(filter_order) = 5),
counted AS (
    SELECT part, filter_order, step, letter,
        count(*) FILTER (NOT fails AND NOT gone) AS kept,
        count(*) FILTER (fails AND NOT gone) AS removed,
        count(*) FILTER (fails AND gone) AS redundant,
        count(*) FILTER (failed = letter) AS unique_fails,
        count(*) FILTER (fails AND NOT gone AND quality = 1) AS good_lost,
        count(*) FILTER (fails AND NOT gone AND toxic = 1) AS toxic_lost
    FROM (
        SELECT *, contains(failed, letter) AS fails,
            translate(failed, left(filter_order, step - 1), '') <> failed AS gone
        FROM judged, steps)
    GROUP BY ALL)
SELECT * EXCLUDE (letter), CAST(sum(removed) OVER (PARTITION BY part, letter) AS BIGINT) AS shapley FROM counted
"""
