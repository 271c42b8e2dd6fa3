SELECT * EXCLUDE (platform) FROM {{export_deliveries}} WHERE platform = '올웨이즈'
