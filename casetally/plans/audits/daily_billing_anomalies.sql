WITH billed AS (
    SELECT gerencia, fecha_venta, count(*) AS line_count, sum(hl) AS hl
    FROM dm_venta
    WHERE indicadores_comerciales = 1 AND gerencia IS NOT NULL
      AND fecha_venta BETWEEN DATE '2025-01-01' - 56 AND DATE '2026-12-31'
    GROUP BY ALL
),
past AS (
    SELECT areas.gerencia, days.fecha_venta, coalesce(billed.hl, 0)::DECIMAL(28, 6) AS hl
    FROM (SELECT DISTINCT gerencia FROM billed) AS areas
    CROSS JOIN (SELECT DATE '2025-01-01' + range::INT AS fecha_venta FROM range(730)) AS days
    CROSS JOIN (SELECT range::INT AS weeks FROM range(1, 9))
    LEFT JOIN billed
        ON billed.gerencia = areas.gerencia AND billed.fecha_venta = days.fecha_venta - 7 * weeks
),
usual AS (
    SELECT gerencia, fecha_venta, usual_hl, median(abs(hl - usual_hl)) AS spread,
        count(*) FILTER (hl > 0) AS selling_weeks
    FROM past
    JOIN (SELECT gerencia, fecha_venta, median(hl) AS usual_hl FROM past GROUP BY ALL)
        USING (gerencia, fecha_venta)
    GROUP BY ALL
)
SELECT gerencia, fecha_venta, coalesce(line_count, 0) AS line_count, coalesce(hl, 0) AS hl,
    usual_hl, spread,
    CASE
        WHEN selling_weeks < 7 THEN 'sparse'
        WHEN line_count IS NULL THEN 'missing'
        WHEN coalesce(hl, 0) < usual_hl - 5 * spread THEN 'low'
        WHEN coalesce(hl, 0) > usual_hl + 5 * spread THEN 'high'
        ELSE 'normal'
    END AS status
FROM usual
LEFT JOIN billed USING (gerencia, fecha_venta)
