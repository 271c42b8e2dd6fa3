SELECT * FROM {{timed_orders}} QUALIFY rank() OVER (PARTITION BY order_key ORDER BY recorded_at DESC, src_file DESC) = 1
