WITH current_customer AS (
    SELECT * FROM dm_cliente
    QUALIFY row_number() OVER (PARTITION BY cliente_id ORDER BY mes DESC) = 1
),
described AS (
    SELECT cliente_id, line.mes, hl, nr,
        supervisor, canal, segmento, departamento, estado, club_b, kkaa_cadena
    FROM dm_venta AS line
    LEFT JOIN current_customer USING (cliente_id)
    WHERE line.indicadores_comerciales = 1
)
SELECT attribute, attribute_value, mes, count(*) AS line_count,
    count(DISTINCT cliente_id) AS customers, sum(hl) AS hl, sum(nr) AS nr
FROM described UNPIVOT INCLUDE NULLS (
    attribute_value FOR attribute
    IN (supervisor, canal, segmento, departamento, estado, club_b, kkaa_cadena)
)
GROUP BY ALL
