WITH in_scope AS (
    SELECT * FROM dm_venta
    WHERE year(fecha_venta) IN (2025, 2026)
      AND direccion = 'PE Dir Centro Orient'
      AND estratificacion IN ('Cervezas', 'Licores', 'Ready To Drink', 'Gaseosas', 'Agua', 'Maltas')
      AND indicadores_comerciales = 1
)
SELECT line.direccion, line.gerencia, centro, unidad_negocio_revenue_volumen_meta AS "UN_META",
    unidad_negocio_revenue_1yp AS "UN_1YP", agrupador, line.estratificacion,
    classes.marca, classes.marca_gpa, classes.pack, material_id, product.nombre AS nombre_sku,
    agrupador_sku AS "Agrupador (Sku)", agrupador_tipo_2_0 AS "Agrupador (Tipo 2.0)",
    kpi_premium AS premium, ms_ss AS multipack,
    strftime(fecha_venta, '%Y') AS ano, strftime(fecha_venta, '%m') AS mes,
    numero_documento_venta, posicion_venta,
    hl, caja_fisica, caja_equivalente, gsi, excise, descuento, nr
FROM in_scope AS line
LEFT JOIN dm_cliente AS customer USING (cliente_id)
LEFT JOIN dm_material AS product USING (material_id)
LEFT JOIN revenue_maestro_sku AS classes ON classes.sku = line.material_id
