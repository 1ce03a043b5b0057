WITH line AS (SELECT * FROM dm_venta WHERE indicadores_comerciales = 1),
plain AS (
    SELECT mes, direccion, count(*) AS lines, sum(hl) AS hl, sum(nr) AS nr FROM line GROUP BY ALL
),
joined AS (
    SELECT line.mes, line.direccion, count(*) AS lines, sum(hl) AS hl, sum(nr) AS nr
    FROM line
    LEFT JOIN dm_cliente USING (cliente_id)
    LEFT JOIN revenue_maestro_sku ON sku = material_id
    GROUP BY ALL
)
SELECT plain.mes, plain.direccion, plain.lines AS line_count, joined.lines AS joined_lines,
    plain.hl, joined.hl AS joined_hl, plain.nr, joined.nr AS joined_nr
FROM plain
JOIN joined ON plain.mes IS NOT DISTINCT FROM joined.mes
    AND plain.direccion IS NOT DISTINCT FROM joined.direccion
