-- The current sales and the warehouse rows, stacked.
SELECT true AS is_source, * EXCLUDE (status, channel, note, landed_on) FROM current_sales
UNION ALL
SELECT false, * EXCLUDE (loaded_at) FROM warehouse_transactions
