WITH item AS (
    SELECT numero_documento_venta AS basket, material_id,
        count(*) OVER (PARTITION BY material_id) AS own_baskets
    FROM dm_venta
    WHERE indicadores_comerciales = 1 AND agrupador = 'Venta' AND material_id IS NOT NULL
    GROUP BY basket, material_id
),
pair AS (
    SELECT a.material_id AS material_a, b.material_id AS material_b, count(*) AS baskets,
        a.own_baskets AS baskets_a, b.own_baskets AS baskets_b
    FROM item AS a
    JOIN item AS b ON a.basket = b.basket AND a.material_id < b.material_id
    GROUP BY ALL
)
SELECT *, baskets / baskets_a AS confidence_ab, baskets / baskets_b AS confidence_ba,
    baskets * (SELECT count(DISTINCT basket) FROM item) / (baskets_a * baskets_b) AS lift
FROM pair
WHERE baskets >= 5
