WITH line AS (
    SELECT material_id, volumen::DECIMAL(28, 4) * unidades_caja AS master_case_litres, hl,
        caja_fisica, caja_fisica * master_case_litres * 0.01 - hl AS gap
    FROM dm_venta JOIN dm_material USING (material_id)
)
SELECT material_id, master_case_litres, count(*) AS line_count,
    count(*) FILTER (abs(gap) > 0.001) AS mismatched_lines,
    100 * sum(hl) / nullif(sum(caja_fisica), 0) AS billed_case_litres, sum(hl) AS hl
FROM line
WHERE gap IS NOT NULL
GROUP BY ALL
