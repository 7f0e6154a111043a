WITH split AS (
    SELECT *, list_transform(
        regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda f: nullif(CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END, '')) AS fields
    FROM export_rows
)
SELECT r.file_id, r.file_kind, r.line_no, r.fields, coalesce(h.fields, []) AS header
FROM split r
LEFT JOIN (FROM split WHERE line_no = 1) h USING (file_id, file_kind)
WHERE r.line_no > 1 AND r.line_text <> ''
