WITH RECURSIVE item AS (
    SELECT DISTINCT numero_documento_venta AS basket, material_id,
        count(DISTINCT numero_documento_venta) OVER () AS all_baskets
    FROM dm_venta
    WHERE indicadores_comerciales = 1 AND agrupador = 'Venta' AND material_id IS NOT NULL
),
held AS (
    SELECT basket, [material_id] AS members, all_baskets FROM item
    UNION ALL
    SELECT basket, list_append(members, material_id), held.all_baskets
    FROM held JOIN item USING (basket)
    WHERE material_id > members[-1]
    QUALIFY count(*) OVER (PARTITION BY members, material_id)
        >= greatest(10, held.all_baskets / 200)
)
SELECT array_to_string(members, ',') AS combo, len(members)::INTEGER AS products,
    count(*) AS baskets, count(*) / all_baskets AS support
FROM held
WHERE len(members) > 1
GROUP BY members, all_baskets
