WITH current_customer AS (
    SELECT * FROM dm_cliente
    QUALIFY row_number() OVER (PARTITION BY cliente_id ORDER BY mes DESC) = 1
),
chain AS (
    SELECT strftime(fecha_venta, '%Y') AS ano, kkaa_cadena, count(DISTINCT cliente_id) AS customers,
        sum(hl) AS hl, sum(gsi) AS gsi, sum(descuento) AS descuento, sum(excise) AS excise,
        sum(nr) AS nr, sum(vic) AS vic, sum(vlc) AS vlc, sum(maco) AS maco
    FROM dm_venta AS line
    JOIN current_customer USING (cliente_id)
    WHERE line.indicadores_comerciales = 1 AND fecha_venta IS NOT NULL AND kkaa_cadena IS NOT NULL
    GROUP BY ALL
)
SELECT *, nr / nullif(hl, 0) AS nr_per_hl, maco / nullif(nr, 0) AS margin_rate,
    CASE WHEN maco IS NOT NULL THEN (
        SELECT 1 + count(*) FROM chain AS other WHERE other.ano = own.ano AND other.maco > own.maco
    ) END::INTEGER AS maco_rank
FROM chain AS own
