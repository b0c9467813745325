"""Incrementally update the orders table from the update feed, without a full re-export."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from orderlens.analytics.cleaning import clean_orders, delivery_columns, is_delivered
from orderlens.sources.order_updates import (
    ORDER_STATE_COLUMNS,
    VERSION_COLUMNS,
    get_latest_states,
    filter_newer_states,
    null_version_columns,
    get_rejected_updates,
    validate_updates,
)
from orderlens.sources.stored import DELETED_COLUMN, KeyedTable


class OrderStore:
    """Stores orders in ``table`` and invalid updates, with their raw text and rejection reason, in ``quarantine``.

    Each row records the version of its source update and is only overwritten by a newer one, so batches can arrive
    out of order or be replayed.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.table = KeyedTable(spark, f"{folder}/orders", "order_id")
        self.quarantine = KeyedTable(spark, f"{folder}/rejected_updates", "update_id")

    def start_from(self, snapshot: DataFrame) -> None:
        """Initialize the table from the exported orders if it does not exist yet."""
        if not self.table.exists():
            self.table.replace(
                self._exported_rows(snapshot).withColumns(null_version_columns())
            )

    def screen(self, updates: DataFrame, strict: bool = False) -> DataFrame:
        """Quarantine invalid updates and return all updates with their validation results."""
        validated = validate_updates(updates, strict)
        self.quarantine.merge(get_rejected_updates(validated))
        return validated

    def apply(self, updates: DataFrame, strict: bool = False) -> DataFrame:
        """Upsert a batch of updates and return the order ids of all valid updates, including stale ones."""
        latest_states = get_latest_states(self.screen(updates, strict))
        stored_states = self.table.last_written(
            updates, only=col("update_id").isNotNull()
        )
        self.table.merge(
            self._updated_rows(filter_newer_states(latest_states, stored_states))
        )
        return latest_states.select("order_id")

    def read(self) -> DataFrame:
        """Return the current orders. ``update_id`` is null for rows that have never been updated."""
        return self.table.read().drop("exported_at")

    def _exported_rows(self, snapshot: DataFrame) -> DataFrame:
        return snapshot.select(*ORDER_STATE_COLUMNS)

    def _updated_rows(self, states: DataFrame) -> DataFrame:
        return states


class CleanOrderStore(OrderStore):
    """Stores only cleaned, delivered orders.

    An order that is no longer delivered is replaced by a versioned tombstone, so a stale, late-arriving
    ``delivered`` update cannot restore it.
    """

    def __init__(self, spark: SparkSession, folder: str, as_of: date | None = None):
        super().__init__(spark, folder)
        self.as_of = as_of

    def read(self) -> DataFrame:
        return self.table.read().drop(*VERSION_COLUMNS)

    def _exported_rows(self, snapshot: DataFrame) -> DataFrame:
        return clean_orders(snapshot, self.as_of)

    def _updated_rows(self, states: DataFrame) -> DataFrame:
        return states.select(
            *delivery_columns(self.as_of),
            *VERSION_COLUMNS,
            (~is_delivered()).alias(DELETED_COLUMN),
        )
