WITH attributed AS (
    SELECT 'at_sale' AS basis, cliente_id, mes, direccion, gerencia FROM dm_venta
    UNION ALL
    SELECT 'historia', cliente_id, mes, direccion_historia, gerencia_historia FROM dm_venta
    UNION ALL
    SELECT 'venta', cliente_id, mes, direccion_venta, gerencia_venta FROM dm_venta
),
snap AS (
    SELECT *, min(mes) OVER customer AS first_mes, max(mes) OVER customer AS latest_mes,
        unnest(['own_month', 'first', 'latest']) AS snapshot
    FROM (SELECT DISTINCT * FROM dm_cliente_mensual)
    WINDOW customer AS (PARTITION BY cliente_id)
),
compared AS (
    SELECT basis, snapshot,
        line.direccion IS NOT DISTINCT FROM snap.direccion
            AND line.gerencia IS NOT DISTINCT FROM snap.gerencia AS same
    FROM attributed AS line
    JOIN snap USING (cliente_id)
    WHERE snap.mes
        = CASE snapshot WHEN 'first' THEN first_mes WHEN 'latest' THEN latest_mes ELSE line.mes END
),
tests AS (
    SELECT basis, unnest(['own_month', 'first', 'latest']) AS snapshot
    FROM (SELECT unnest(['at_sale', 'historia', 'venta']) AS basis)
)
SELECT basis, snapshot, count(same) AS compared_lines, count(*) FILTER (same) AS matching_lines,
    matching_lines / nullif(compared_lines, 0) AS match_rate
FROM tests
LEFT JOIN compared USING (basis, snapshot)
GROUP BY basis, snapshot
