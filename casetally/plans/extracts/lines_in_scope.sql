WITH in_scope AS (
    SELECT * FROM dm_venta
    WHERE year(fecha_venta) IN (2025, 2026)
      AND direccion = 'PE Dir Centro Orient'
      AND estratificacion IN ('Cervezas', 'Licores', 'Ready To Drink', 'Gaseosas', 'Agua', 'Maltas')
      AND indicadores_comerciales = 1
)
SELECT mes, numero_documento_venta, posicion_venta, cliente_id, material_id, fecha_venta,
    indicadores_comerciales, agrupador, hl, caja_fisica, nr, gerencia, estratificacion
FROM in_scope
