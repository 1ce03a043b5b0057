WITH line AS (
    SELECT *,
        material_id IN (SELECT sku FROM revenue_maestro_sku WHERE kpi_premium = 'Premium')
            AS premium,
        material_id IN (SELECT sku FROM revenue_maestro_sku WHERE ms_ss = 'MS') AS multipack,
        EXISTS (SELECT 1 FROM revenue_maestro_sku WHERE sku = material_id) AS classified
    FROM dm_venta
    WHERE indicadores_comerciales = 1
),
sums AS (
    SELECT mes, direccion, estratificacion, coalesce(sum(hl), 0) AS hl,
        coalesce(sum(hl) FILTER (premium), 0) AS premium_hl,
        coalesce(sum(hl) FILTER (multipack), 0) AS multipack_hl,
        coalesce(sum(hl) FILTER (NOT classified), 0) AS unclassified_hl
    FROM line
    GROUP BY ALL
)
SELECT *, if(hl > 0, premium_hl / hl, NULL) AS premium_share,
    if(hl > 0, multipack_hl / hl, NULL) AS multipack_share
FROM sums
