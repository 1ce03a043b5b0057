WITH product AS (
    SELECT gerencia, estratificacion, material_id,
        coalesce(sum(caja_fisica) FILTER (year(fecha_venta) = 2025), 0) AS q0,
        coalesce(sum(caja_fisica) FILTER (year(fecha_venta) = 2026), 0) AS q1,
        coalesce(sum(nr) FILTER (year(fecha_venta) = 2025), 0) AS r0,
        coalesce(sum(nr) FILTER (year(fecha_venta) = 2026), 0) AS r1,
        material_id IS NOT NULL AND q0 > 0 AND q1 > 0 AS continuing
    FROM dm_venta
    WHERE indicadores_comerciales = 1 AND year(fecha_venta) IN (2025, 2026)
    GROUP BY gerencia, estratificacion, material_id
),
sums AS (
    SELECT gerencia, estratificacion, sum(r0) AS nr_2025, sum(r1) AS nr_2026,
        sum(r0) FILTER (continuing) AS old_nr, sum(r1) FILTER (continuing) AS new_nr,
        sum(q1) FILTER (continuing) / sum(q0) FILTER (continuing) AS growth,
        sum(q1 * (r0 / q0)) FILTER (continuing) AS at_old_prices,
        coalesce(sum(r1 - r0) FILTER (NOT continuing), 0) AS portfolio_effect
    FROM product
    GROUP BY ALL
),
effects AS (
    SELECT *, new_nr - at_old_prices AS price, old_nr * (growth - 1) AS volume,
        at_old_prices - old_nr * growth AS mix
    FROM sums
)
SELECT gerencia, estratificacion, nr_2025, nr_2026,
    if(abs(price) >= 0.005, price, 0) AS price_effect,
    if(abs(volume) >= 0.005, volume, 0) AS volume_effect,
    if(abs(mix) >= 0.005, mix, 0) AS mix_effect, portfolio_effect
FROM effects
