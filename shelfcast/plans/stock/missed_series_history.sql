-- uses: forecast_alignment
WITH worst AS (
    SELECT warehouse_id, item_name
    FROM forecast_alignment
    GROUP BY warehouse_id, item_name
    ORDER BY sum(missed_quantity) DESC, warehouse_id, item_name
    LIMIT 4
)
SELECT warehouse_id, item_name, as_of_date, COLUMNS('_quantity$')
FROM forecast_alignment JOIN worst USING (warehouse_id, item_name)
