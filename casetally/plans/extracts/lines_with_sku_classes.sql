SELECT numero_documento_venta, posicion_venta, cliente_id, material_id, fecha_venta, hl, nr,
    marca AS sku_marca, pack AS sku_pack, kpi_premium AS sku_kpi_premium
FROM dm_venta
LEFT JOIN revenue_maestro_sku ON sku = material_id
