SELECT * EXCLUDE (uploaded_at) FROM {{export_orders}} WHERE platform = '올웨이즈'
