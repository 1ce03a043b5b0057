SELECT mes, numero_documento_venta, posicion_venta, cliente_id, material_id, fecha_venta,
    indicadores_comerciales, agrupador, hl, caja_fisica, nr, gerencia
FROM dm_venta
WHERE direccion = 'PE Dir Centro Orient'
