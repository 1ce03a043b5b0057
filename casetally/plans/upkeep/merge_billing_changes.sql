WITH latest_change AS (
    SELECT * FROM cambio_venta
    QUALIFY row_number() OVER (
        PARTITION BY numero_documento_venta, posicion_venta ORDER BY cambio_id DESC
    ) = 1
),
merged AS (
    SELECT * FROM dm_venta ANTI JOIN latest_change USING (numero_documento_venta, posicion_venta)
    UNION ALL BY NAME
    SELECT * FROM latest_change WHERE operacion <> 'D'
)
SELECT numero_documento_venta, posicion_venta, cliente_id, material_id, fecha_venta, mes, agrupador,
    hl, caja_fisica, gsi, descuento, nr, cambio_id
FROM merged
