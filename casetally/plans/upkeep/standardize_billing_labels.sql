WITH spellings AS (
    SELECT name, value, count(*) AS line_count
    FROM (
        UNPIVOT dm_venta
        ON direccion, gerencia, agrupador, estratificacion, estado_venta, clase_venta
    )
    GROUP BY ALL
),
standards AS (
    SELECT name, value,
        first_value(value) OVER (
            PARTITION BY name, trim(lower(nfc_normalize(value)), ' ') ORDER BY line_count DESC, value
        ) AS standard
    FROM spellings
)
SELECT numero_documento_venta, posicion_venta, a.standard AS direccion, b.standard AS gerencia,
    c.standard AS agrupador, d.standard AS estratificacion, e.standard AS estado_venta,
    f.standard AS clase_venta, nr,
    len(list_filter([a, b, c, d, e, f], lambda each: each.value <> each.standard)) AS changed_labels
FROM dm_venta AS line
LEFT JOIN standards AS a ON a.name = 'direccion' AND a.value = line.direccion
LEFT JOIN standards AS b ON b.name = 'gerencia' AND b.value = line.gerencia
LEFT JOIN standards AS c ON c.name = 'agrupador' AND c.value = line.agrupador
LEFT JOIN standards AS d ON d.name = 'estratificacion' AND d.value = line.estratificacion
LEFT JOIN standards AS e ON e.name = 'estado_venta' AND e.value = line.estado_venta
LEFT JOIN standards AS f ON f.name = 'clase_venta' AND f.value = line.clase_venta
