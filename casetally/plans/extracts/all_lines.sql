SELECT * FROM dm_venta
