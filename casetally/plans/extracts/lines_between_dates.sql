SELECT mes, numero_documento_venta, posicion_venta, cliente_id, material_id, fecha_venta,
    indicadores_comerciales, agrupador, hl, caja_fisica, nr
FROM dm_venta
WHERE year(fecha_venta) IN (2025, 2026)
