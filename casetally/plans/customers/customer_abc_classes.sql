WITH revenue AS (
    SELECT strftime(fecha_venta, '%Y') AS ano, cliente_id, sum(nr) AS nr
    FROM dm_venta
    WHERE indicadores_comerciales = 1 AND cliente_id IS NOT NULL AND fecha_venta IS NOT NULL
    GROUP BY ALL
    HAVING sum(nr) > 0
),
ranked AS (
    SELECT *, row_number() OVER by_size AS place, sum(nr) OVER by_size AS so_far,
        sum(nr) OVER (PARTITION BY ano) AS whole
    FROM revenue
    WINDOW by_size AS (PARTITION BY ano ORDER BY nr DESC, cliente_id)
)
SELECT ano, cliente_id, nr, place, so_far / whole AS cumulative_share,
    CASE WHEN so_far - nr < 0.8 * whole THEN 'A' WHEN so_far - nr < 0.95 * whole THEN 'B' ELSE 'C'
    END AS abc_class
FROM ranked
