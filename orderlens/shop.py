"""Storage-agnostic access to a marketplace's source and derived tables."""

from collections.abc import Callable
from datetime import date
from functools import cache, cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from orderlens import files
from orderlens.analytics import cleaning, delivery, features
from orderlens.schemas import SCHEMAS
from orderlens.sources.exports import find_exports, read_export
from orderlens.sources.stored import StoredTable

VIEW_PREFIX = "orderlens_"


class Shop:
    """Lazy access to the source tables by name. ``as_of`` is the reference date for orders with no delivery date."""

    def __init__(
        self, read_table: Callable[[str], DataFrame], as_of: date | None = None
    ):
        self.table = cache(read_table)
        self.as_of = as_of

    @classmethod
    def from_folder(
        cls, spark: SparkSession, folder: str, as_of: date | None = None
    ) -> "Shop":
        """Read from the ingest job's output folder, or a folder containing ``<table>.parquet`` for each table."""
        ingest_paths = [
            write.path for write in StoredTable(spark, folder).writes()[-1:]
        ]

        def read_table(name: str) -> DataFrame:
            for base_path in (*ingest_paths, folder):
                if files.exists(spark, f"{base_path}/{name}.parquet"):
                    return spark.read.schema(SCHEMAS[name]).parquet(
                        f"{base_path}/{name}.parquet"
                    )
            raise FileNotFoundError(f"{folder} has no table {name}.")

        return cls(read_table, as_of)

    @classmethod
    def from_csv(
        cls, spark: SparkSession, folder: str, as_of: date | None = None
    ) -> "Shop":
        """Read the known columns of a CSV export. Every query reparses it, so ingest it first if it is read often."""
        paths = find_exports(spark, folder)
        return cls(
            lambda name: read_export(spark, paths[name], name).to(
                StructType.fromDDL(SCHEMAS[name])
            ),
            as_of,
        )

    @property
    def orders(self) -> DataFrame:
        return self.table("shop_orders")

    @property
    def items(self) -> DataFrame:
        return self.table("order_items")

    @property
    def reviews(self) -> DataFrame:
        return self.table("order_reviews")

    @property
    def products(self) -> DataFrame:
        return self.table("products")

    @property
    def translation(self) -> DataFrame:
        return self.table("category_translation")

    @property
    def customers(self) -> DataFrame:
        return self.table("shop_customers")

    @cached_property
    def clean_orders(self) -> DataFrame:
        return cleaning.clean_orders(self.orders, self.as_of)

    @cached_property
    def clean_products(self) -> DataFrame:
        return cleaning.clean_products(self.products, self.translation)

    @cached_property
    def review_sample(self) -> DataFrame:
        return delivery.review_sample(self.clean_orders, self.reviews)

    @cached_property
    def features(self) -> DataFrame:
        return features.order_features(
            self.clean_orders, self.reviews, self.items, self.clean_products
        )

    def publish_views(self, prefix: str = VIEW_PREFIX) -> list[str]:
        """Create or replace temp views for the six source tables and the two cleaned tables.

        The prefix prevents them from shadowing unrelated tables. Returns the view names without the prefix.
        """
        views = {
            "customers": self.customers,
            "orders": self.orders,
            "order_items": self.items,
            "order_reviews": self.reviews,
            "products": self.products,
            "translation": self.translation,
            "v_cleaned_products": self.clean_products,
            "v_cleaned_orders": self.clean_orders,
        }
        for name, df in views.items():
            df.createOrReplaceTempView(prefix + name)
        return list(views)
