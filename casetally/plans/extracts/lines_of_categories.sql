SELECT mes, numero_documento_venta, posicion_venta, cliente_id, material_id, fecha_venta,
    indicadores_comerciales, agrupador, hl, caja_fisica, nr, estratificacion
FROM dm_venta
WHERE estratificacion IN ('Cervezas', 'Licores', 'Ready To Drink', 'Gaseosas', 'Agua', 'Maltas')
