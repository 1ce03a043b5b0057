WITH current_customer AS (
    SELECT * FROM dm_cliente
    QUALIFY row_number() OVER (PARTITION BY cliente_id ORDER BY mes DESC) = 1
),
classes AS (
    SELECT sku AS material_id, min(marca) AS marca, min(pack) AS pack,
        min(agrupador_tipo_2_0) AS tipo
    FROM revenue_maestro_sku
    GROUP BY sku
)
SELECT numero_documento_venta, posicion_venta, cliente_id, material_id, fecha_venta, line.mes,
    line.gerencia, customer.gerencia AS gerencia_actual, centro, canal,
    product.nombre AS nombre_sku, classes.marca, classes.pack, tipo, hl, nr
FROM dm_venta AS line
LEFT JOIN current_customer AS customer USING (cliente_id)
LEFT JOIN dm_material AS product USING (material_id)
LEFT JOIN classes USING (material_id)
