WITH given AS (SELECT *, TIMESTAMP '2018-06-01' AS as_of FROM shop_orders)
SELECT * FROM $delivery_measures
