-- uses: export_records
WITH picked AS (
    SELECT *, list_transform(wanted, lambda name: fields[list_position(header, name)]) AS v
    FROM export_records,
         (SELECT ['order_item_id', 'order_id', 'item_name', 'quantity', 'price_per_unit', 'amount',
                  'discount_amount', 'profit'] AS wanted)
    WHERE file_kind = 'lines'
), judged AS (
    SELECT *, CASE
        WHEN len([n FOR n IN wanted IF len([h FOR h IN header IF h = n]) = 1]) < 8 THEN 'header'
        WHEN len(fields) <> len(header) THEN 'shape'
        WHEN len([x FOR x IN v[1:2] IF regexp_full_match(x, '[0-9]{1,18}')]) < 2 THEN 'id'
        WHEN len([x FOR x IN v[4:8] IF NOT regexp_full_match(x, '-?[0-9]+(\.[0-9]+)?')]) > 0 THEN 'number'
    END AS reject_reason
    FROM picked
)
SELECT file_id, line_no, v[1]::BIGINT AS order_item_id, v[2]::BIGINT AS order_id, v[3] AS item_name,
       v[4]::DOUBLE AS quantity, v[5]::DOUBLE AS price_per_unit, v[6]::DOUBLE AS amount,
       v[7]::DOUBLE AS discount_amount, v[8]::DOUBLE AS profit, reject_reason
FROM (SELECT * REPLACE (CASE WHEN reject_reason IS NULL THEN v END AS v) FROM judged)
