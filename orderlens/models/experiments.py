"""Experiment tracking: metrics and attached tables for each run of a named experiment."""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit, regexp_extract

from orderlens import files
from orderlens.models import explain
from orderlens.models.ensemble import Ensemble
from orderlens.operators.rows import union_by_name
from orderlens.runtime import run_in_parallel, create_small_dataframe
from orderlens.sources.stored import WRITE_OPTIONS, StoredTable

log = logging.getLogger(__name__)

MODEL, PLOT_POINTS = "model", "plot_points"


class Experiment:
    """Stores run metrics in ``<base_dir>/runs`` and attachments in ``<base_dir>/attachments`` or a custom path."""

    def __init__(
        self, spark: SparkSession, base_dir: str, attachments: str | None = None
    ):
        self.spark = spark
        self._runs = StoredTable(spark, f"{base_dir}/runs")
        self._attachments = attachments or f"{base_dir}/attachments"

    def log_run(self, metrics: DataFrame, attachments: Mapping[str, DataFrame]) -> int:
        """Log a run with one row of metrics and return its number. The run is kept even if an attachment write fails."""
        run_no = self._runs.append(metrics).number

        def write_attachment(name: str) -> None:
            try:
                attachments[name].write.options(**WRITE_OPTIONS).parquet(
                    self.location(run_no, name)
                )
            except Exception:
                log.warning(
                    "Run %d is logged, but attaching %s to it failed.",
                    run_no,
                    name,
                    exc_info=True,
                )

        run_in_parallel(self.spark, write_attachment, attachments)
        return run_no

    def runs(self) -> DataFrame:
        """Return the ``run_no`` and metrics of every run."""
        run_no = regexp_extract(
            "_metadata.file_path", r"/(\d+)-append[^/]*/[^/]+$", 1
        ).cast("int")
        paths = [write.path for write in self._runs.writes()] or [self._runs.path]
        return self.spark.read.parquet(*paths, mergeSchema=True).select(
            run_no.alias("run_no"), "*"
        )

    def location(self, run_no: int, name: str) -> str:
        return f"{self._attachments}/{run_no}/{name}"

    def attached(self, name: str, schema: str) -> DataFrame:
        """Union the named attachment across runs, adding ``run_no`` and skipping missing or incomplete writes."""
        run_numbers = [write.number for write in self._runs.writes()]
        tables = (
            self.spark.read.schema(schema)
            .parquet(self.location(run_no, name))
            .withColumn("run_no", lit(run_no))
            for run_no in run_numbers
            if files.exists(self.spark, f"{self.location(run_no, name)}/_SUCCESS")
        )
        return union_by_name(
            [create_small_dataframe(self.spark, [], f"run_no INT, {schema}"), *tables]
        )

    def compare(self, metrics: Sequence[str]) -> DataFrame:
        """Return the given metrics and a SHAP summary per run and feature, flagging the highest-``roc_auc`` run."""
        runs = self.runs()
        best_run = (
            runs.dropna(subset="roc_auc").orderBy(desc("roc_auc"), "run_no").first()
        )
        feature_stats = explain.summarize_points(
            self.attached(PLOT_POINTS, explain.POINT_SCHEMA), "run_no"
        )
        is_best = (
            col("run_no").eqNullSafe(best_run and best_run.run_no).alias("is_best")
        )
        joined = feature_stats.join(runs.select("run_no", *metrics), "run_no")
        return joined.select(
            "run_no", "feature", *metrics, *feature_stats.columns[2:], is_best
        )


def model_attachments(
    df: DataFrame, model: Ensemble, points: DataFrame | None = None
) -> dict[str, DataFrame]:
    """Build a run's model and SHAP summary plot attachments. Pass stored ``points`` to avoid recomputing them."""
    points = explain.plot_points(df, model) if points is None else points
    return {MODEL: model.to_frame(df.sparkSession).coalesce(1), PLOT_POINTS: points}
