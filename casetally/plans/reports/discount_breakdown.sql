WITH sums AS (
    SELECT mes, gerencia, estratificacion, sum(gsi) AS gsi, sum(descuento) AS descuento,
        sum(descuento_canal) AS descuento_canal, sum(descuento_promocion) AS descuento_promocion,
        sum(descuento_combo) AS descuento_combo
    FROM dm_venta
    WHERE indicadores_comerciales = 1
    GROUP BY ALL
)
SELECT *,
    coalesce(descuento, 0) - coalesce(descuento_canal, 0) - coalesce(descuento_promocion, 0)
        - coalesce(descuento_combo, 0) AS remainder,
    descuento / nullif(gsi, 0) AS discount_rate
FROM sums
