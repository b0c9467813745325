"""Quantile binning of training data into compact, column-major blocks with one byte per feature value."""

import math
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, spark_partition_id, when

from orderlens.operators.rows import unpivot_features
from orderlens.operators.running import running_totals
from orderlens.schemas import FEATURES, LABEL

MAX_BINS = 64


def find_thresholds(df: DataFrame) -> list[list[float]]:
    """Compute the edges of up to ``MAX_BINS`` roughly equal-frequency bins per feature, using exact ranks.

    Low-cardinality features get one bin per distinct value. Each edge is just above the midpoint of adjacent values.
    """
    counts = (
        unpivot_features(df, FEATURES)
        .groupBy("feature", "value")
        .agg(count("*").alias("rows"))
    )
    ranked = running_totals(
        counts.withColumn("kinds", lit(1)), "value", ["rows", "kinds"], ["feature"]
    )
    quantile_bin = expr(f"{MAX_BINS} * (2 * rows_before + rows) DIV (2 * rows_total)")
    bin_index = when(col("kinds_total") <= MAX_BINS, col("kinds_before")).otherwise(
        quantile_bin
    )
    bin_ranges = sorted(
        ranked.groupBy("feature", bin_index)
        .agg(F.min("value"), F.max("value"))
        .collect()
    )
    return [
        [
            math.nextafter(lower_bin[3] / 2 + upper_bin[2] / 2, math.inf)
            for lower_bin, upper_bin in pairwise(
                row for row in bin_ranges if row.feature == feature
            )
        ]
        for feature in FEATURES
    ]


def to_blocks(
    df: DataFrame, thresholds: Sequence[Sequence[float]], num_blocks: int
) -> DataFrame:
    """Pack the rows into up to ``num_blocks`` blocks of ``bins`` and ``labels``.

    Rows are hash-partitioned and sorted by their values, so the layout does not depend on the input partitioning.
    """

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if all_batches := list(batches):
            block_ids, labels, *columns = (
                column.to_numpy()
                for column in pa.Table.from_batches(all_batches).columns
            )
            if np.isnan(columns).any() or not np.isin(labels, (0, 1)).all():
                raise ValueError(
                    "Every training row needs all features, and a label of 0 or 1."
                )
            bins = [
                np.searchsorted(edges, column, "right")
                for edges, column in zip(thresholds, columns)
            ]
            packed = [np.array(values, np.uint8).tobytes() for values in (bins, labels)]
            yield pa.record_batch(
                {"block": block_ids[:1], "bins": packed[:1], "labels": packed[1:]}
            )

    key_cols = ("order_id", *FEATURES, LABEL)
    partitioned = (
        df.select(*key_cols)
        .repartition(num_blocks, *key_cols)
        .sortWithinPartitions(*key_cols)
    )
    inputs = partitioned.select(
        spark_partition_id(), *(col(name).cast("double") for name in (LABEL, *FEATURES))
    )
    return inputs.mapInArrow(pack_partition, "block INT, bins BINARY, labels BINARY")
