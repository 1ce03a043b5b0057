SELECT * FROM dm_cliente
