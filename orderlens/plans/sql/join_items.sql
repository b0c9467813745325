SELECT pairs.*, product_id, price, freight_value FROM $join_reviews pairs JOIN order_items USING (order_id)
