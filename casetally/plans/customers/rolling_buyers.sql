WITH visit AS (
    SELECT DISTINCT direccion, fecha_venta, cliente_id
    FROM dm_venta
    WHERE indicadores_comerciales = 1 AND agrupador = 'Venta'
      AND cliente_id IS NOT NULL AND fecha_venta IS NOT NULL
),
selling_day AS (SELECT DISTINCT direccion, fecha_venta AS day FROM visit)
SELECT selling_day.direccion, day AS fecha_venta,
    count(DISTINCT cliente_id) FILTER (visit.fecha_venta = day) AS buyers_day,
    count(DISTINCT cliente_id) FILTER (visit.fecha_venta >= day - 29) AS buyers_30d,
    count(DISTINCT cliente_id) AS buyers_90d
FROM selling_day
JOIN visit ON visit.direccion IS NOT DISTINCT FROM selling_day.direccion
    AND visit.fecha_venta BETWEEN day - 89 AND day
GROUP BY selling_day.direccion, day
