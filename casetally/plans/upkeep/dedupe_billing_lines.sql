SELECT numero_documento_venta, posicion_venta, cliente_id, material_id, fecha_venta,
    hl, caja_fisica, nr, fecha_carga, count(*) OVER line - 1 AS dropped_rows
FROM dm_venta
WINDOW line AS (PARTITION BY numero_documento_venta, posicion_venta)
QUALIFY row_number() OVER (
    line ORDER BY fecha_carga DESC, nr DESC NULLS LAST, caja_fisica DESC NULLS LAST,
        hl DESC NULLS LAST, fecha_venta DESC NULLS LAST, cliente_id DESC NULLS LAST,
        material_id DESC NULLS LAST
) = 1
