WITH different AS (SELECT DISTINCT * FROM dm_venta),
candidates AS (
    SELECT 255 - left_out AS members, sum(copies) AS row_count, sum(copies - 1) AS surplus_rows,
        count(*) FILTER (copies > 1) AS repeated_values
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
),
qualifying AS (
    SELECT * FROM (SELECT unnest([0, 25, 100]) AS allowed_bp, * FROM candidates)
    WHERE 10000 * surplus_rows <= allowed_bp * row_count
)
SELECT allowed_bp,
    array_to_string(list_filter(
        ['agrupador', 'caja_fisica', 'cliente_id', 'fecha_carga', 'fecha_venta', 'material_id',
            'numero_documento_venta', 'posicion_venta'],
        lambda name, place: (members >> (8 - place)) & 1 = 1
    ), ',') AS key_columns,
    bit_count(members) AS key_size, row_count, surplus_rows, repeated_values
FROM qualifying AS found
WHERE NOT EXISTS (
    SELECT 1 FROM qualifying AS smaller
    WHERE smaller.allowed_bp = found.allowed_bp AND smaller.members <> found.members
        AND smaller.members & found.members = smaller.members
)
