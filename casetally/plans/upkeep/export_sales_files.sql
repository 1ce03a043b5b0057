WITH records AS (
    SELECT direccion, fecha_venta, cliente_id, material_id, sum(hl) AS hl, sum(nr) AS nr,
        row_number() OVER (
            PARTITION BY direccion
            ORDER BY fecha_venta NULLS FIRST, cliente_id NULLS FIRST, material_id NULLS FIRST
        ) AS place
    FROM dm_venta
    WHERE indicadores_comerciales = 1 AND year(fecha_venta) IN (2025, 2026)
    GROUP BY direccion, fecha_venta, cliente_id, material_id
)
SELECT direccion, (place - 1) // 10000 + 1 AS file_number, count(*) AS record_count,
    count(nombre) AS named_records, min(fecha_venta) AS first_day, max(fecha_venta) AS last_day,
    sum(hl) AS hl, sum(nr) AS nr
FROM records
LEFT JOIN dm_material USING (material_id)
GROUP BY ALL
