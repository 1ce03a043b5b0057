WITH line AS (
    SELECT *, strftime(fecha_venta, '%Y%m') AS sale_month,
        max(fecha_carga) OVER (PARTITION BY sale_month) >= TIMESTAMP '2026-12-01' AS refreshed
    FROM dm_venta
    WHERE indicadores_comerciales = 1 AND fecha_venta IS NOT NULL
)
SELECT sale_month, direccion, gerencia, agrupador, material_id, count(*) AS line_count,
    sum(hl) AS hl, sum(caja_fisica) AS caja_fisica, sum(caja_equivalente) AS caja_equivalente,
    sum(gsi) AS gsi, sum(excise) AS excise, sum(descuento) AS descuento, sum(nr) AS nr, refreshed
FROM line
GROUP BY ALL
