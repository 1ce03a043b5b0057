WITH different AS (SELECT DISTINCT * FROM dm_venta),
qualifying AS (
    SELECT 255 - left_out AS members
    FROM (
        SELECT count(*) AS copies,
            grouping(agrupador, caja_fisica, cliente_id, fecha_carga, fecha_venta, material_id,
                numero_documento_venta, posicion_venta) AS left_out
        FROM different
        GROUP BY CUBE (agrupador, caja_fisica, cliente_id, fecha_carga, fecha_venta, material_id,
            numero_documento_venta, posicion_venta)
    )
    WHERE left_out < 255
    GROUP BY left_out
    HAVING 10000 * sum(copies - 1) <= 100 * sum(copies)
),
near_keys AS (
    SELECT list_filter(range(1, 9), lambda place: (members >> (8 - place)) & 1 = 1) AS places
    FROM qualifying AS found
    WHERE NOT EXISTS (
        SELECT 1 FROM qualifying AS smaller
        WHERE smaller.members <> found.members AND smaller.members & found.members = smaller.members
    )
),
colliding AS (
    SELECT places,
        list_select([agrupador, caja_fisica, cliente_id, fecha_carga, fecha_venta, material_id,
            numero_documento_venta, posicion_venta], places) AS combination,
        as_text.*
    FROM near_keys, (SELECT COLUMNS(*)::VARCHAR FROM different) AS as_text
    QUALIFY count(*) OVER (PARTITION BY places, combination) > 1
),
combinations AS (
    SELECT places, combination, column_name, count(*) AS sharing,
        count(DISTINCT [cell]) AS variants
    FROM colliding
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (places, combination))))
    GROUP BY ALL
)
SELECT
    array_to_string(list_select(
        ['agrupador', 'caja_fisica', 'cliente_id', 'fecha_carga', 'fecha_venta', 'material_id',
            'numero_documento_venta', 'posicion_venta'], places
    ), ',') AS key_columns,
    column_name, count(*) AS repeated_values, count(*) FILTER (variants > 1) AS differing_values,
    sum(sharing - 1) AS surplus_rows, sum(sharing - variants) AS surplus_with_column
FROM combinations
GROUP BY places, column_name
HAVING differing_values > 0
