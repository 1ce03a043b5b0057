WITH in_scope AS (
    SELECT * FROM dm_venta
    WHERE year(fecha_venta) IN (2025, 2026)
      AND direccion = 'PE Dir Centro Orient'
      AND estratificacion IN ('Cervezas', 'Licores', 'Ready To Drink', 'Gaseosas', 'Agua', 'Maltas')
      AND indicadores_comerciales = 1
),
combinations AS (
    SELECT DISTINCT line.direccion, unidad_negocio_revenue_1yp, agrupador, line.estratificacion,
        material_id, semana, fecha_venta,
        customer.gerencia, centro, unidad_negocio_revenue_volumen_meta, product.nombre,
        classes.marca, marca_gpa, classes.pack, agrupador_sku, agrupador_tipo_2_0,
        kpi_premium, ms_ss
    FROM in_scope AS line
    LEFT JOIN dm_cliente AS customer USING (cliente_id)
    LEFT JOIN dm_material AS product USING (material_id)
    LEFT JOIN revenue_maestro_sku AS classes ON classes.sku = line.material_id
)
SELECT count(*) AS total_filas FROM combinations
