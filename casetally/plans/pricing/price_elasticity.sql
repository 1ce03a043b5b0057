WITH line AS (
    SELECT material_id, cliente_id, ln((gsi + descuento) / caja_fisica) AS x, ln(caja_fisica) AS y
    FROM dm_venta
    WHERE indicadores_comerciales = 1 AND agrupador = 'Venta'
      AND caja_fisica > 0 AND gsi + descuento > 0
      AND cliente_id IS NOT NULL AND material_id IS NOT NULL
),
centred AS (
    SELECT material_id, cliente_id, x - avg(x) OVER own AS x, y - avg(y) OVER own AS y
    FROM line
    WINDOW own AS (PARTITION BY material_id, cliente_id)
)
SELECT material_id, count(*) AS line_count, count(DISTINCT cliente_id) AS customers,
    CASE
        WHEN sum(x * x) < 0.0001 THEN NULL
        WHEN abs(sum(x * y) / sum(x * x)) < 0.000001 THEN 0
        ELSE sum(x * y) / sum(x * x)
    END AS elasticity
FROM centred
GROUP BY material_id
