SELECT * FROM revenue_maestro_sku
