SELECT * FROM store_deliveries WHERE recorded_at = (SELECT max(recorded_at) FROM store_deliveries)
