SELECT row_id, warehouse_id,
       unnest(['amount', 'discount', 'net_order_amount', 'profit']) AS column_name,
       unnest([amount, discount, net_order_amount, profit]) AS x
FROM (SELECT *, row_number() OVER () AS row_id FROM order_headers)
