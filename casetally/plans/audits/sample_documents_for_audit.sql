SELECT mes, direccion, numero_documento_venta,
    count(*) OVER (PARTITION BY mes, direccion) AS stratum_documents,
    count(*) AS line_count, sum(nr) AS nr
FROM dm_venta
GROUP BY mes, direccion, numero_documento_venta
QUALIFY row_number() OVER (
    PARTITION BY mes, direccion ORDER BY sha256(numero_documento_venta::VARCHAR)
) <= 5
