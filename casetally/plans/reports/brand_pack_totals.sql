WITH classes AS (
    SELECT sku AS material_id, min(marca) AS marca, min(pack) AS pack
    FROM revenue_maestro_sku
    GROUP BY sku
)
SELECT mes, marca, pack,
    sum(hl) AS hl, sum(caja_fisica) AS caja_fisica, sum(gsi) AS gsi, sum(nr) AS nr
FROM dm_venta
LEFT JOIN classes USING (material_id)
WHERE indicadores_comerciales = 1
GROUP BY ALL
