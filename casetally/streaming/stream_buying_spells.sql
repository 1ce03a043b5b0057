WITH line AS (
    SELECT cliente_id, fecha_venta AS day, hl, nr
    FROM dm_venta
    WHERE indicadores_comerciales = 1 AND agrupador = 'Venta'
      AND cliente_id IS NOT NULL AND fecha_venta IS NOT NULL
),
spell AS (
    SELECT DISTINCT cliente_id, day AS first_day
    FROM line
    WHERE NOT EXISTS (
        SELECT 1 FROM line AS earlier
        WHERE earlier.cliente_id = line.cliente_id AND line.day - earlier.day BETWEEN 1 AND 30
    )
)
SELECT line.cliente_id, first_day, max(day) AS last_day,
    count(*) AS line_count, sum(hl) AS hl, sum(nr) AS nr
FROM line
ASOF JOIN spell ON spell.cliente_id = line.cliente_id AND line.day >= spell.first_day
GROUP BY ALL
