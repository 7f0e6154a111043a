-- uses: export_records
WITH picked AS (
    SELECT *, list_transform(wanted, lambda name: fields[list_position(header, name)]) AS v
    FROM export_records,
         (SELECT ['order_id', 'customer_id', 'warehouse_id', 'amount', 'discount', 'net_order_amount',
                  'profit', 'order_date', 'order_status'] AS wanted)
    WHERE file_kind = 'orders'
), judged AS (
    SELECT *, CASE
        WHEN len([n FOR n IN wanted IF len([h FOR h IN header IF h = n]) = 1]) < 9 THEN 'header'
        WHEN len(fields) <> len(header) THEN 'shape'
        WHEN len([x FOR x IN v[1:3] IF regexp_full_match(x, '[0-9]{1,18}')]) < 3 THEN 'id'
        WHEN try_strptime(v[8], '%d/%m/%Y') IS NULL OR v[8] LIKE '%/0000'
             OR NOT regexp_full_match(v[8], '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN 'date'
        WHEN len([x FOR x IN v[4:7] IF NOT regexp_full_match(x, '-?[0-9]+(\.[0-9]+)?')]) > 0 THEN 'number'
    END AS reject_reason
    FROM picked
)
SELECT file_id, line_no, v[1]::BIGINT AS order_id, strptime(v[8], '%d/%m/%Y')::DATE AS order_date,
       v[2]::BIGINT AS customer_id, v[3]::BIGINT AS warehouse_id, v[4]::DOUBLE AS amount,
       v[5]::DOUBLE AS discount, v[6]::DOUBLE AS net_order_amount, v[7]::DOUBLE AS profit,
       v[9] AS order_status, reject_reason
FROM (SELECT * REPLACE (CASE WHEN reject_reason IS NULL THEN v END AS v) FROM judged)
