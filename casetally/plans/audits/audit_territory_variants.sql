WITH current_customer AS (
    SELECT * FROM dm_cliente
    QUALIFY row_number() OVER (PARTITION BY cliente_id ORDER BY mes DESC) = 1
),
line AS MATERIALIZED (SELECT *, row_number() OVER () AS line_id FROM dm_venta),
attributed AS (
    SELECT line_id, 'at_sale' AS basis, direccion, gerencia FROM line
    UNION ALL
    SELECT line_id, 'historia', direccion_historia, gerencia_historia FROM line
    UNION ALL
    SELECT line_id, 'venta', direccion_venta, gerencia_venta FROM line
    UNION ALL
    SELECT line_id, 'current', customer.direccion, customer.gerencia
    FROM line LEFT JOIN current_customer AS customer USING (cliente_id)
),
compared AS (
    SELECT mes, hl, a.basis AS basis_a, b.basis AS basis_b,
        a.direccion IS DISTINCT FROM b.direccion AS other_division,
        other_division OR a.gerencia IS DISTINCT FROM b.gerencia AS other_territory
    FROM line
    JOIN attributed AS a USING (line_id)
    JOIN attributed AS b USING (line_id)
    WHERE a.basis < b.basis
)
SELECT mes, basis_a, basis_b, count(*) AS line_count,
    count(*) FILTER (other_territory) AS differing_lines,
    count(*) FILTER (other_division) AS differing_division_lines,
    coalesce(sum(hl) FILTER (other_territory), 0) AS differing_hl
FROM compared
GROUP BY ALL
