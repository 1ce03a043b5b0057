WITH levels AS (
    SELECT unnest([
        'direccion', 'director', 'gerencia', 'gerente', 'subgerencia', 'supervisor', 'vendedor',
        'zona_pem', 'zona_comisional', 'zona_venta', 'centro', 'canal', 'subcanal',
        'subcanal_local', 'subcanal_regional', 'departamento', 'provincia', 'distrito'
    ]) AS level
),
newest AS (
    SELECT COLUMNS(*)::VARCHAR FROM dm_cliente
    QUALIFY row_number() OVER (PARTITION BY cliente_id ORDER BY mes DESC) = 1
),
cells AS (
    FROM (UNPIVOT newest ON COLUMNS(* EXCLUDE (cliente_id)) INTO NAME level VALUE value)
    SEMI JOIN levels USING (level)
),
combinations AS (
    SELECT child.level AS child_level, parent.level AS parent_level, child.value AS child_value,
        parent.value AS parent_value, count(*) AS customers
    FROM cells AS child
    JOIN cells AS parent USING (cliente_id)
    GROUP BY ALL
),
children AS (
    SELECT child_level, parent_level, child_value, sum(customers) AS members,
        max(customers) AS most, count(*) AS parents
    FROM combinations
    GROUP BY ALL
)
SELECT child.level AS child_level, parent.level AS parent_level,
    coalesce(sum(members), 0) AS customers, count(child_value) AS child_values,
    count(*) FILTER (parents > 1) AS split_values,
    coalesce(sum(members - most), 0) AS misplaced_customers, max(parents) = 1 AS nests
FROM levels AS child
JOIN levels AS parent ON child.level <> parent.level
LEFT JOIN children ON children.child_level = child.level AND children.parent_level = parent.level
GROUP BY ALL
