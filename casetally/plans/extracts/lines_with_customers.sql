SELECT numero_documento_venta, posicion_venta, cliente_id, material_id, fecha_venta, hl, nr,
    customer.mes AS cliente_mes, customer.gerencia AS cliente_gerencia, centro AS cliente_centro
FROM dm_venta
LEFT JOIN dm_cliente AS customer USING (cliente_id)
