WITH revenue AS (
    SELECT strftime(fecha_venta, '%Y') AS ano, gerencia, cliente_id, sum(nr) AS nr
    FROM dm_venta
    WHERE indicadores_comerciales = 1
      AND cliente_id IS NOT NULL AND fecha_venta IS NOT NULL AND nr IS NOT NULL
    GROUP BY ALL
)
SELECT ano, gerencia, cliente_id,
    (row_number() OVER (area ORDER BY nr DESC, cliente_id))::INTEGER AS place, nr,
    if(sum(nr) OVER area > 0, nr / sum(nr) OVER area, NULL) AS area_share
FROM revenue
WINDOW area AS (PARTITION BY ano, gerencia)
QUALIFY place <= 10
