SELECT * REPLACE (
    CASE WHEN regexp_full_match(order_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
              AND order_date NOT LIKE '%/0000'
         THEN try_strptime(order_date, '%d/%m/%Y')::DATE
    END AS order_date)
FROM order_headers
