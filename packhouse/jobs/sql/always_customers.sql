SELECT * EXCLUDE (first_order_key) FROM {{new_customers}} WHERE platform = '올웨이즈'
