WITH daily AS (
    SELECT cliente_id, fecha_venta, strftime(fecha_venta, '%Y%m') AS month, sum(total) AS total
    FROM dm_venta
    WHERE cliente_id IS NOT NULL AND fecha_venta IS NOT NULL AND total IS NOT NULL
    GROUP BY ALL
),
billed AS (
    SELECT cliente_id, today.fecha_venta, today.month, sum(recent.total) AS billed_30d
    FROM daily AS today
    JOIN daily AS recent USING (cliente_id)
    WHERE today.fecha_venta - recent.fecha_venta BETWEEN 0 AND 29
    GROUP BY ALL
)
SELECT billed.cliente_id, fecha_venta, snap.mes AS snapshot_mes, linea_credito, billed_30d,
    billed_30d / linea_credito AS usage_rate
FROM billed
ASOF JOIN (SELECT DISTINCT * FROM dm_cliente_mensual) AS snap
    ON snap.cliente_id = billed.cliente_id AND billed.month >= snap.mes
WHERE linea_credito > 0 AND billed_30d > linea_credito
