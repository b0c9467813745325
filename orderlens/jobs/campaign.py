"""Retention campaign job: select buyers at risk of leaving a bad review, contacting each at most once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from orderlens.analytics.cleaning import clean_orders
from orderlens.analytics.features import build_unreviewed_features
from orderlens.functions.risk import is_high_risk, reported_probability
from orderlens.jobs.ingest import ReviewStore
from orderlens.jobs.orders import OrderStore
from orderlens.models.ensemble import Ensemble
from orderlens.models.predict import with_risk
from orderlens.operators.joins import lookup_join
from orderlens.operators.rows import union_by_name
from orderlens.runtime import materialize
from orderlens.schemas import FEATURES
from orderlens.serving.offers import retention_prompt
from orderlens.shop import Shop
from orderlens.sources.stored import StoredTable

_BUYER_KEY = "customer_unique_id"


class Campaign:
    """Stores the ``outbox``, the latest run's unmatched orders (``without_buyer``) and ingested updates and reviews."""

    def __init__(self, spark: SparkSession, export: Shop, folder: str):
        self.export = export
        self.orders = OrderStore(spark, folder)
        self.late = ReviewStore(spark, folder)
        self.outbox = StoredTable(spark, f"{folder}/outbox")
        self.without_buyer = StoredTable(spark, f"{folder}/without_buyer")

    def run(
        self,
        model: Ensemble,
        updates: DataFrame | None = None,
        review_files: DataFrame | None = None,
    ) -> None:
        """Ingest any updates and reviews, then append new buyers with a high-risk, unreviewed order to the outbox.

        Each buyer gets one row for their highest-risk order, with ties broken by the smallest order id. A run appends
        its rows in a single write and never updates them, so rerunning or resuming neither drops nor duplicates rows.
        """
        orders = self._current_orders(updates)
        reviews = self._current_reviews(review_files)
        features = build_unreviewed_features(
            orders, reviews, self.export.items, self.export.clean_products
        )
        high_risk = with_risk(features, model).where(is_high_risk(col("probability")))
        candidate = struct(
            (-col("margin")).alias("rank"), "order_id", "probability", *FEATURES
        )
        by_order = materialize(
            _select_highest_risk(
                high_risk.withColumn("candidate", candidate), "order_id"
            )
        )

        # Reduce to the highest-risk candidate per join key at each step to avoid a many-to-many order/buyer join.
        candidates = materialize(
            lookup_join(
                orders.select("order_id", "customer_id"), by_order, "order_id"
            ).distinct()
        )
        buyers = self.export.customers.select("customer_id", _BUYER_KEY).dropna()
        with_buyer = materialize(
            lookup_join(
                buyers, _select_highest_risk(candidates, "customer_id"), "customer_id"
            )
        )
        matched = lookup_join(
            candidates,
            with_buyer.select("customer_id").distinct(),
            "customer_id",
            "left_semi",
        )
        unmatched = by_order.join(
            matched.select("order_id").distinct(), "order_id", "left_anti"
        )
        self.without_buyer.replace(unmatched.select("candidate.*").drop("rank"))

        new_entries = _select_highest_risk(with_buyer, _BUYER_KEY).select(
            _BUYER_KEY, "candidate.*"
        )
        if self.outbox.exists():
            new_entries = new_entries.join(self.outbox.read(), _BUYER_KEY, "left_anti")
        self.outbox.append(
            new_entries.select(
                _BUYER_KEY,
                lit(len(self.outbox.writes()) + 1).alias("run_no"),
                "order_id",
                reported_probability(col("probability")).alias("churn_probability"),
                retention_prompt(col("probability")).alias("prompt"),
            )
        )

    def _current_orders(self, updates: DataFrame | None) -> DataFrame:
        if updates is not None:
            self.orders.start_from(self.export.orders)
            self.orders.apply(updates)
        return clean_orders(
            self.orders.read() if self.orders.table.exists() else self.export.orders,
            self.export.as_of,
        )

    def _current_reviews(self, review_files: DataFrame | None) -> DataFrame:
        if review_files is not None:
            self.late.load(review_files)
        late_reviews = [self.late.reviews.read()] if self.late.reviews.exists() else []
        return union_by_name(
            df.select("order_id") for df in (self.export.reviews, *late_reviews)
        )


def _select_highest_risk(df: DataFrame, key: str) -> DataFrame:
    return df.groupBy(key).agg(F.min("candidate").alias("candidate"))
