WITH sums AS (
    SELECT mes, direccion, estratificacion, count(*) AS line_count, sum(hl) AS hl,
        sum(caja_fisica) AS caja_fisica, sum(gsi) AS gsi, sum(descuento) AS descuento, sum(nr) AS nr
    FROM dm_venta
    WHERE indicadores_comerciales = 1 AND agrupador = 'Venta'
    GROUP BY ALL
)
SELECT *, (gsi + descuento) / nullif(caja_fisica, 0) AS ptr_final FROM sums
