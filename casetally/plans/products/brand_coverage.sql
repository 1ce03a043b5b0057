WITH brand AS (
    SELECT sku AS material_id, min(marca) AS marca FROM revenue_maestro_sku GROUP BY sku
),
active AS (
    SELECT cliente_id, mes, gerencia, count(*) OVER (PARTITION BY mes, gerencia) AS active_customers
    FROM (SELECT DISTINCT * FROM dm_cliente_mensual WHERE estado = 'Activo')
)
SELECT mes, active.gerencia, marca, count(DISTINCT cliente_id) AS buyers, active_customers,
    buyers / active_customers AS coverage
FROM dm_venta
JOIN active USING (cliente_id, mes)
JOIN brand USING (material_id)
WHERE indicadores_comerciales = 1 AND agrupador = 'Venta' AND marca IS NOT NULL
GROUP BY mes, active.gerencia, marca, active_customers
