WITH brand AS (
    SELECT sku AS material_id, min(marca) AS marca FROM revenue_maestro_sku GROUP BY sku
),
main AS (
    SELECT cliente_id, estratificacion, year(fecha_venta) AS year, marca,
        sum(sum(hl)) OVER own AS volume
    FROM dm_venta JOIN brand USING (material_id)
    WHERE indicadores_comerciales = 1 AND agrupador = 'Venta' AND hl > 0
      AND cliente_id IS NOT NULL AND estratificacion IS NOT NULL AND marca IS NOT NULL
    GROUP BY cliente_id, estratificacion, year, marca
    WINDOW own AS (PARTITION BY cliente_id, estratificacion, year)
    QUALIFY row_number() OVER (own ORDER BY sum(hl) DESC, marca) = 1
)
SELECT estratificacion, earlier.marca AS from_marca, later.marca AS to_marca, count(*) AS customers,
    coalesce(sum(earlier.volume), 0) AS hl_before, coalesce(sum(later.volume), 0) AS hl_now
FROM (SELECT * FROM main WHERE year = 2025) AS earlier
FULL JOIN (SELECT * FROM main WHERE year = 2026) AS later USING (cliente_id, estratificacion)
GROUP BY ALL
