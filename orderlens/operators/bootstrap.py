"""Poisson bootstrap of the ROC AUC, with all replicates sampled in one pass over the sorted score histogram.

Each row gets a Poisson(1) weight per replicate, so c rows with the same score and class get a combined Poisson(c)
weight. Resamples are never materialized: each batch of consecutive scores emits three partial sums per replicate.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, try_divide, xxhash64

from orderlens.operators.running import running_totals
from orderlens.runtime import materialize

_SPAN_SCHEMA = (
    "replicate LONG, start DOUBLE, positives DOUBLE, negatives DOUBLE, wins DOUBLE"
)

# Constants of the SplitMix64 generator: its increment and its two (shift, multiplier) mixing steps.
_SPLITMIX_INCREMENT = 0x9E3779B97F4A7C15
_SPLITMIX_MIXERS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB))


def resampled_auc(
    histogram: DataFrame,
    score_col: str,
    pos_col: str,
    neg_col: str,
    num_replicates: int,
    seed: int,
) -> DataFrame:
    """Return the ``auc`` of each ``replicate``, or null if it lacks a class. Replicate 0 is the original data.

    Sampling is deterministic given the seed, score and class, so partitioning and task retries do not affect it.
    """
    sorted_df = (
        histogram.repartitionByRange(score_col)
        .sortWithinPartitions(score_col)
        .select(
            score_col,
            pos_col,
            neg_col,
            *(xxhash64(lit(seed), lit(label), score_col) for label in (1, 0))
        )
    )

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores, pos_counts, neg_counts, pos_seeds, neg_seeds = (
                column.to_numpy() for column in batch.columns
            )
            pos_counts = np.column_stack(
                [pos_counts, _sample_poisson(pos_counts, pos_seeds, num_replicates)]
            )
            neg_counts = np.column_stack(
                [neg_counts, _sample_poisson(neg_counts, neg_seeds, num_replicates)]
            )
            yield pa.record_batch(
                {
                    "replicate": np.arange(num_replicates + 1),
                    "start": np.full(num_replicates + 1, scores[0]),
                    "positives": pos_counts.sum(axis=0),
                    "negatives": neg_counts.sum(axis=0),
                    "wins": (
                        pos_counts * (neg_counts.cumsum(axis=0) - neg_counts / 2)
                    ).sum(axis=0),
                }
            )

    batch_stats_df = sorted_df.mapInArrow(summarize, _SPAN_SCHEMA)
    totals_df = running_totals(
        materialize(batch_stats_df), "start", ["negatives"], ["replicate"]
    )
    wins = F.sum(col("wins") + col("positives") * col("negatives_before"))
    return totals_df.groupBy("replicate").agg(
        try_divide(wins, F.sum("positives") * F.sum("negatives")).alias("auc")
    )


def _sample_poisson(
    means: np.ndarray, seeds: np.ndarray, num_samples: int
) -> np.ndarray:
    """Draw ``num_samples`` Poisson samples per mean by inverting the CDF, truncated at about 10 standard deviations."""
    samples = np.zeros((len(means), num_samples))
    for mean in np.unique(means[means > 0]):
        half_width = int(10 * np.sqrt(mean)) + 10
        support = np.arange(max(0, mean - half_width), mean + half_width)
        log_pmf = np.concatenate([[0.0], np.log(mean / support[1:]).cumsum()])
        cdf = np.exp(log_pmf - log_pmf.max()).cumsum()
        mask = means == mean
        samples[mask] = support[
            np.searchsorted(cdf / cdf[-1], _sample_uniform(seeds[mask], num_samples))
        ]
    return samples


def _sample_uniform(seeds: np.ndarray, num_samples: int) -> np.ndarray:
    state = (
        seeds.astype(np.uint64)[:, None]
        + np.arange(1, num_samples + 1, dtype=np.uint64) * _SPLITMIX_INCREMENT
    )
    for shift, multiplier in _SPLITMIX_MIXERS:
        state = (state ^ (state >> shift)) * multiplier
    return (state >> 11) / 2.0**53
