WITH latest_change AS (
    SELECT * FROM cambio_venta
    QUALIFY row_number() OVER (
        PARTITION BY numero_documento_venta, posicion_venta ORDER BY cambio_id DESC
    ) = 1
),
counted AS (
    SELECT numero_documento_venta, posicion_venta,
        max(cambio_id) AS cambio_id, count(DISTINCT cambio_id) AS change_count
    FROM cambio_venta
    GROUP BY ALL
)
SELECT counted.numero_documento_venta, counted.posicion_venta, cambio_id,
    operacion IS NULL AS deleted, cliente_id, material_id, fecha_venta, hl, caja_fisica, nr,
    change_count
FROM counted
LEFT JOIN (SELECT * FROM latest_change WHERE operacion <> 'D') USING (cambio_id)
