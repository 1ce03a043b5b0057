WITH cells AS (
    SELECT 'dm_venta' AS holder, * FROM (
        UNPIVOT (SELECT typeof(COLUMNS(*)) || ':' || COLUMNS(*) FROM dm_venta) ON COLUMNS(*))
    UNION ALL
    SELECT 'dm_cliente', * FROM (
        UNPIVOT (SELECT typeof(COLUMNS(*)) || ':' || COLUMNS(*) FROM dm_cliente) ON COLUMNS(*))
    UNION ALL
    SELECT 'dm_material', * FROM (
        UNPIVOT (SELECT typeof(COLUMNS(*)) || ':' || COLUMNS(*) FROM dm_material) ON COLUMNS(*))
    UNION ALL
    SELECT 'revenue_maestro_sku', * FROM (
        UNPIVOT (SELECT typeof(COLUMNS(*)) || ':' || COLUMNS(*) FROM revenue_maestro_sku)
        ON COLUMNS(*))
),
counted AS (
    SELECT *, count(*) OVER own AS distinct_values, sum(copies) OVER own AS filled_rows
    FROM (
        SELECT holder, name, regexp_replace(value, '^INTEGER:', 'BIGINT:') AS typed,
            count(*) AS copies
        FROM cells
        WHERE regexp_matches(value, '^(INTEGER|BIGINT|VARCHAR):')
        GROUP BY ALL
    )
    WINDOW own AS (PARTITION BY holder, name)
)
SELECT child.holder AS child_table, child.name AS child_column, parent.holder AS parent_table,
    parent.name AS parent_column, child.distinct_values AS child_values,
    parent.distinct_values AS parent_values, count(*) AS shared_values,
    count(*) / min(child.distinct_values) AS containment,
    min(child.filled_rows) - sum(child.copies) AS unmatched_rows,
    coalesce(sum(child.copies) FILTER (parent.copies > 1), 0) AS multiplied_rows
FROM counted AS child
JOIN counted AS parent ON child.typed = parent.typed AND child.holder <> parent.holder
GROUP BY ALL
HAVING containment >= 0.5
