WITH lines AS (
    SELECT gerencia, canal, estratificacion, marca, pack,
        if(year(fecha_venta) = 2025, nr, 0) AS nr_2025, if(year(fecha_venta) = 2026, nr, 0) AS nr_2026
    FROM dm_venta
    LEFT JOIN (
        SELECT cliente_id, arg_max_null(canal, mes) AS canal FROM dm_cliente GROUP BY ALL
    ) USING (cliente_id)
    LEFT JOIN (
        SELECT sku AS material_id, min(marca) AS marca, min(pack) AS pack
        FROM revenue_maestro_sku
        GROUP BY ALL
    ) USING (material_id)
    WHERE indicadores_comerciales = 1 AND nr IS NOT NULL AND year(fecha_venta) IN (2025, 2026)
),
slices AS (
    SELECT gerencia, canal, estratificacion, marca, pack,
        5 - bit_count(grouping(gerencia, canal, estratificacion, marca, pack)) AS depth,
        sum(nr_2025) AS nr_2025, sum(nr_2026) AS nr_2026
    FROM lines
    GROUP BY CUBE (gerencia, canal, estratificacion, marca, pack)
),
notable AS (
    SELECT slices.*, nr_2026 - nr_2025 * (later / base) AS excess
    FROM slices, (SELECT sum(nr_2025) AS base, sum(nr_2026) AS later FROM lines)
    WHERE depth = list_count([gerencia, canal, estratificacion, marca, pack])
      AND depth > 0 AND base > 0 AND later > 0 AND abs(excess) >= later / 1000
)
SELECT *,
    NOT EXISTS (
        FROM notable AS wider
        WHERE wider.depth < own.depth AND abs(wider.excess) >= abs(own.excess)
          AND (wider.gerencia IS NULL OR wider.gerencia = own.gerencia)
          AND (wider.canal IS NULL OR wider.canal = own.canal)
          AND (wider.estratificacion IS NULL OR wider.estratificacion = own.estratificacion)
          AND (wider.marca IS NULL OR wider.marca = own.marca)
          AND (wider.pack IS NULL OR wider.pack = own.pack)
    ) AS is_driver
FROM notable AS own
