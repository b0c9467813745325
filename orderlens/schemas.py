"""Marketplace table schemas and model input columns."""

LABEL = "is_low_rating"

# Model inputs. Order matters: saved trees reference features by index.
FEATURES = (
    "actual_delivery_days",
    "delivery_diff_days",
    "is_delayed",
    "items_count",
    "total_order_value",
    "total_freight_value",
    "avg_product_weight",
    "avg_photos_qty",
    "avg_description_length",
)

# Maps source column names to cleaned names for the three order timestamps used in the analysis.
ORDER_TIMESTAMP_COLUMNS = {
    "order_purchase_timestamp": "purchase_time",
    "order_delivered_customer_date": "delivered_to_customer_time",
    "order_estimated_delivery_date": "estimated_delivery_time",
}

# The six tables in a full export. They have no key constraints: all columns are nullable and rows may be duplicated.
EXPORT_SCHEMAS = {
    "shop_customers": """
        customer_id STRING, customer_unique_id STRING, customer_zip_code_prefix STRING,
        customer_city STRING, customer_state STRING""",
    "shop_orders": """
        order_id STRING, customer_id STRING, order_status STRING, order_purchase_timestamp TIMESTAMP_NTZ,
        order_approved_at TIMESTAMP_NTZ, order_delivered_carrier_date TIMESTAMP_NTZ,
        order_delivered_customer_date TIMESTAMP_NTZ, order_estimated_delivery_date TIMESTAMP_NTZ""",
    "order_items": """
        order_id STRING, order_item_id BIGINT, product_id STRING, seller_id STRING,
        shipping_limit_date TIMESTAMP_NTZ, price DECIMAL(12,2), freight_value DECIMAL(12,2)""",
    "order_reviews": """
        review_id STRING, order_id STRING, review_score INT, review_comment_title STRING,
        review_comment_message STRING, review_creation_date TIMESTAMP_NTZ, review_answer_timestamp TIMESTAMP_NTZ""",
    "products": """
        product_id STRING, product_category_name STRING, product_name_lenght INT, product_description_lenght INT,
        product_photos_qty INT, product_weight_g INT, product_length_cm INT, product_height_cm INT,
        product_width_cm INT""",
    "category_translation": "product_category_name STRING, product_category_name_english STRING",
}

# Incremental feeds that arrive after a full export.
FEED_SCHEMAS = {
    "order_updates": """
        update_id BIGINT, exported_at TIMESTAMP_NTZ, order_id STRING, customer_id STRING, order_status STRING,
        order_purchase_timestamp STRING, order_delivered_customer_date STRING, order_estimated_delivery_date STRING""",
    "review_files": "file_id BIGINT, received_at TIMESTAMP_NTZ, csv_text STRING",
    "score_requests": "request_id BIGINT, received_at TIMESTAMP_NTZ, payload STRING",
}

SCHEMAS = EXPORT_SCHEMAS | FEED_SCHEMAS

# Columns required to compute the statistics and features. All other export columns are optional.
REQUIRED_COLUMNS = {
    "shop_customers": (),
    "shop_orders": (
        "order_id",
        "customer_id",
        "order_status",
        *ORDER_TIMESTAMP_COLUMNS,
    ),
    "order_items": ("order_id", "product_id", "price", "freight_value"),
    "order_reviews": ("order_id", "review_score"),
    "products": tuple(EXPORT_SCHEMAS["products"].split()[::2]),
    "category_translation": ("product_category_name", "product_category_name_english"),
}
