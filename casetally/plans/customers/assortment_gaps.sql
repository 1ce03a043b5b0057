WITH current_customer AS (
    SELECT * FROM dm_cliente
    QUALIFY row_number() OVER (PARTITION BY cliente_id ORDER BY mes DESC) = 1
),
purchase AS (
    SELECT DISTINCT cliente_id, material_id, customer.gerencia, canal
    FROM dm_venta AS line
    JOIN current_customer AS customer USING (cliente_id)
    WHERE line.indicadores_comerciales = 1 AND agrupador = 'Venta' AND year(fecha_venta) = 2026
      AND material_id IS NOT NULL AND customer.gerencia IS NOT NULL AND canal IS NOT NULL
),
buyer AS (
    SELECT cliente_id, gerencia, canal, count(*) OVER (PARTITION BY gerencia, canal) AS peers
    FROM purchase
    GROUP BY cliente_id, gerencia, canal
),
core AS (
    SELECT gerencia, canal, material_id, count(*) AS peer_buyers,
        row_number() OVER (PARTITION BY gerencia, canal ORDER BY count(*) DESC, material_id)
            AS place
    FROM purchase
    GROUP BY gerencia, canal, material_id
)
SELECT cliente_id, material_id, gerencia, canal, place::INTEGER AS place, peer_buyers, peers
FROM buyer
JOIN core USING (gerencia, canal)
ANTI JOIN purchase USING (cliente_id, material_id)
WHERE place <= 10
