SELECT numero_documento_venta, posicion_venta, estado_venta, cliente_id, material_id, fecha_venta,
    gerencia, hl, nr
FROM dm_venta
WHERE indicadores_comerciales = 1 AND estado_venta IN ('Pendiente', 'Anulado')
