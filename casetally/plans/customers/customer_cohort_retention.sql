WITH line AS (
    SELECT cliente_id, fecha_venta, nr, min(fecha_venta) OVER (PARTITION BY cliente_id) AS first_day
    FROM dm_venta
    WHERE indicadores_comerciales = 1 AND agrupador = 'Venta'
      AND cliente_id IS NOT NULL AND fecha_venta IS NOT NULL
),
member AS (
    SELECT *, strftime(first_day, '%Y%m') AS cohort,
        date_diff('month', first_day, fecha_venta)::INTEGER AS months_since_first,
        count(DISTINCT cliente_id) OVER (PARTITION BY cohort) AS cohort_size
    FROM line
)
SELECT cohort, months_since_first, count(DISTINCT cliente_id) AS buyers, sum(nr) AS nr, cohort_size,
    buyers / cohort_size AS retention
FROM member
GROUP BY cohort, months_since_first, cohort_size
