SELECT numero_documento_venta, posicion_venta, cliente_id, material_id, fecha_venta, hl, nr,
    centro AS cliente_centro, product.nombre AS material_nombre,
    classes.marca AS sku_marca, classes.pack AS sku_pack
FROM dm_venta
LEFT JOIN dm_cliente USING (cliente_id)
LEFT JOIN dm_material AS product USING (material_id)
LEFT JOIN revenue_maestro_sku AS classes ON sku = material_id
