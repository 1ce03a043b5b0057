WITH classes AS (
    SELECT sku AS material_id, min(COLUMNS(* EXCLUDE sku)) FROM revenue_maestro_sku GROUP BY sku
)
SELECT material_id AS sku, marca, marca_gpa, pack, agrupador_sku AS "Agrupador (Sku)",
    agrupador_tipo_2_0 AS "Agrupador (Tipo 2.0)", kpi_premium, ms_ss,
    count(*) AS line_count, sum(hl) AS hl, sum(nr) AS nr
FROM dm_venta
LEFT JOIN classes USING (material_id)
WHERE indicadores_comerciales = 1 AND material_id IS NOT NULL
GROUP BY ALL
