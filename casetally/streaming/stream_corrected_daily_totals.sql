WITH latest_change AS (
    SELECT * FROM cambio_venta
    QUALIFY row_number() OVER (
        PARTITION BY numero_documento_venta, posicion_venta ORDER BY cambio_id DESC
    ) = 1
),
standing AS (
    SELECT * FROM dm_venta ANTI JOIN latest_change USING (numero_documento_venta, posicion_venta)
    UNION ALL BY NAME
    SELECT * FROM latest_change WHERE operacion <> 'D'
)
SELECT fecha_venta, direccion, count(*) AS line_count,
    coalesce(sum(hl), 0) AS hl, coalesce(sum(nr), 0) AS nr
FROM standing
WHERE indicadores_comerciales = 1
GROUP BY ALL
