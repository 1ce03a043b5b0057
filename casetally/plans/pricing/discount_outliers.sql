WITH line AS (
    SELECT numero_documento_venta, posicion_venta, cliente_id, material_id, mes, gsi, descuento,
        (abs(descuento)::DECIMAL(38, 4) * 100000000)::HUGEINT AS dividend,
        (gsi::DECIMAL(38, 4) * 10000)::HUGEINT AS divisor
    FROM dm_venta
    WHERE indicadores_comerciales = 1 AND agrupador = 'Venta' AND gsi > 0
      AND descuento IS NOT NULL AND material_id IS NOT NULL AND mes IS NOT NULL
),
rated AS (
    SELECT * EXCLUDE (dividend, divisor),
        (-sign(descuento) * (dividend // divisor + (2 * (dividend % divisor) >= divisor)::INTEGER))
            ::BIGINT AS discount_bp
    FROM line
),
medians AS (
    SELECT material_id, mes,
        list(discount_bp ORDER BY discount_bp)[(count(*) + 1) // 2] AS median_bp
    FROM rated
    GROUP BY material_id, mes
)
SELECT rated.*, median_bp
FROM rated JOIN medians USING (material_id, mes)
WHERE discount_bp - median_bp > 2000
