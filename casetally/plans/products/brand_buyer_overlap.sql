WITH brands AS (
    SELECT sku AS material_id, min(marca) AS marca FROM revenue_maestro_sku GROUP BY sku
),
buyers AS (
    SELECT period_label, marca, list(DISTINCT cliente_id) AS ids
    FROM (
        SELECT marca, cliente_id,
            unnest([strftime(fecha_venta, '%Y%m'), strftime(fecha_venta, '%Y'), 'all'])
                AS period_label
        FROM dm_venta
        JOIN brands USING (material_id)
        WHERE indicadores_comerciales = 1 AND agrupador = 'Venta' AND cliente_id IS NOT NULL
            AND fecha_venta IS NOT NULL AND marca IS NOT NULL
    )
    GROUP BY ALL
)
SELECT period_label, a.marca AS marca_a, b.marca AS marca_b, len(a.ids) AS buyers_a,
    len(b.ids) AS buyers_b, len(list_intersect(a.ids, b.ids)) AS buyers_both,
    len(list_distinct(a.ids || b.ids)) AS buyers_either, buyers_both / buyers_either AS overlap
FROM buyers AS a
JOIN buyers AS b USING (period_label)
WHERE a.marca < b.marca
