-- Every marketplace order row, unchanged.
SELECT * FROM shop_orders
