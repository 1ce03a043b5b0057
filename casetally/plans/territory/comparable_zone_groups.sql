WITH RECURSIVE stay AS (
    SELECT DISTINCT cliente_id, zona_venta FROM dm_cliente_mensual WHERE zona_venta IS NOT NULL
),
link AS (
    SELECT DISTINCT one.zona_venta AS here, other.zona_venta AS there
    FROM stay AS one JOIN stay AS other USING (cliente_id)
),
reach AS (
    SELECT here, there FROM link
    UNION
    SELECT reach.here, link.there FROM reach JOIN link ON link.here = reach.there
),
grouped AS (SELECT here AS zona_venta, min(there) AS zone_group FROM reach GROUP BY here),
sizes AS (
    SELECT zone_group, count(DISTINCT zona_venta) AS group_zones,
        count(DISTINCT cliente_id) AS group_customers
    FROM grouped JOIN stay USING (zona_venta)
    GROUP BY zone_group
)
SELECT zona_venta, zone_group, group_zones, group_customers
FROM grouped JOIN sizes USING (zone_group)
