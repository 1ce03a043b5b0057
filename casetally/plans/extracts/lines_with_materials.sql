SELECT numero_documento_venta, posicion_venta, cliente_id, material_id, fecha_venta, hl, nr,
    nombre AS material_nombre, familia AS material_familia, unidades_caja AS material_unidades_caja
FROM dm_venta
LEFT JOIN dm_material USING (material_id)
