SELECT * FROM store_orders WHERE recorded_at = (SELECT max(recorded_at) FROM store_orders)
