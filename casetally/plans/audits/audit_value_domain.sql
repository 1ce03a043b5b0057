SELECT 'agrupador' AS column_name, agrupador AS code, count(*) AS line_count,
    (agrupador IN ('Venta', 'Nota De Crédito')) IS TRUE AS documented
FROM dm_venta GROUP BY agrupador
UNION ALL
SELECT 'estratificacion', estratificacion, count(*),
    (estratificacion IN ('Cervezas', 'Licores', 'Ready To Drink', 'Gaseosas', 'Agua', 'Maltas'))
        IS TRUE
FROM dm_venta GROUP BY estratificacion
UNION ALL
SELECT 'clase_venta', clase_venta, count(*),
    (clase_venta IN ('ZPP1', 'ZPP3', 'ZPO1', 'ZPO3', 'ZPO6', 'ZPO7', 'ZPPV', 'ZPOB', 'ZPP5',
        'ZPD1', 'ZPD3', 'ZPD5', 'ZPD6', 'BKNC', 'ZPDF', 'ZPDB')) IS TRUE
FROM dm_venta GROUP BY clase_venta
UNION ALL
SELECT 'estado_venta', estado_venta, count(*), NULL FROM dm_venta GROUP BY estado_venta
