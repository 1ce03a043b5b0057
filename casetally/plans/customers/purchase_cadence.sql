WITH visit AS (
    SELECT DISTINCT cliente_id, fecha_venta AS day
    FROM dm_venta
    WHERE indicadores_comerciales = 1 AND agrupador = 'Venta'
      AND cliente_id IS NOT NULL AND fecha_venta IS NOT NULL
)
SELECT cliente_id, count(*) AS purchase_days, min(day) AS first_purchase, max(day) AS last_purchase,
    median(gap) AS median_gap, max(gap)::INTEGER AS max_gap,
    (max(latest) - max(day))::INTEGER AS days_silent,
    (days_silent > 2 * median_gap) IS TRUE AS overdue
FROM (
    SELECT *, day - lag(day) OVER (PARTITION BY cliente_id ORDER BY day) AS gap,
        max(day) OVER () AS latest
    FROM visit
)
GROUP BY cliente_id
