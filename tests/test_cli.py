import json
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest

from orderlens import plans
from orderlens.cli import main
from orderlens.jobs.orders import OrderStore
from orderlens.plans import sql
from orderlens.plans.inputs import open_shop
from orderlens.runtime import ensure_checkpoint_folder, materialize, session_settings
from orderlens.serving.responses import RESPONSE_SCHEMA
from orderlens.sources.stored import read_table
from tests import made_up
from tests.support import assert_matches_sql, write_export


@pytest.fixture
def run(spark, capsys):
    def run_command(*args):
        assert main([str(arg) for arg in args]) == 0
        return capsys.readouterr().out.strip()

    return run_command


def test_reports_command_lists_names_and_descriptions(run):
    assert [line.split(maxsplit=1) for line in run("reports").splitlines()] == [
        [name, report.__doc__] for name, report in plans.catalog().items()
    ]


def test_end_to_end_from_csv_to_responses(spark, run, messy_folder, tmp_path):
    export = write_export(open_shop(spark, messy_folder), tmp_path / "csv")
    output = tmp_path / "analysis"
    record = json.loads(
        run(
            "analyze",
            "--csv",
            export,
            "--output",
            output,
            "--trials",
            1,
            "--trees",
            2,
            2,
        )
    )
    assert (record["trials"], record["n_estimators"]) == (1, 2)

    features_path = run(
        "report",
        "order_features",
        "--data",
        output / "tables",
        "--save-to",
        tmp_path / "features",
    )
    assert_matches_sql(
        spark.read.parquet(features_path), messy_folder, sql.statement("order_features")
    )

    registry_args = ("--registry", tmp_path / "registry", "--name", "risk")
    entry = json.loads(
        run(
            "register",
            "--model",
            output / "model",
            *registry_args,
            "--description",
            "first try",
        )
    )
    assert (entry["name"], entry["version"]) == ("risk", 1) and "first try" in run(
        "versions", *registry_args
    )

    log_path = f"{messy_folder}/score_requests.parquet"
    output_path = run(
        "score",
        "--requests",
        log_path,
        "--model",
        entry["location"],
        "--output",
        tmp_path / "responses",
    )
    assert spark.read.json(output_path, RESPONSE_SCHEMA).count() == 80
    assert "retention_strategy" in run("show", tmp_path / "responses")


def test_as_of_date_for_undated_deliveries_defaults_to_today(
    spark, run, tmp_path, monkeypatch
):
    order = (
        "o",
        "c",
        "delivered",
        datetime(2020, 1, 1),
        None,
        None,
        None,
        datetime(2020, 2, 1),
    )
    report_args = (
        "report",
        "clean_orders",
        "--data",
        made_up.write_shop(spark, tmp_path, {"shop_orders": [order]}),
    )

    def is_delayed(*options):
        return (
            spark.read.parquet(
                run(*report_args, *options, "--save-to", tmp_path / "cleaned")
            )
            .first()
            .is_delayed
        )

    monkeypatch.delenv("ORDERLENS_AS_OF", raising=False)
    with session_settings(spark, {"spark.orderlens.asOf": ""}):
        assert is_delayed() == 1
        monkeypatch.setenv("ORDERLENS_AS_OF", "2020-01-15")
        assert (is_delayed(), is_delayed("--as-of", "2020-03-01")) == (0, 1)


def test_sql_command_registers_views_and_preserves_unrelated_ones(
    spark, run, messy_folder
):
    spark.range(3).createOrReplaceTempView("orders")
    statement = "SELECT (SELECT count(*) FROM orders) + 1000 * count(*) FROM orderlens_translation"
    for _ in range(2):
        assert "|5003" in run("sql", statement, "--data", messy_folder)


def test_scoring_accepts_json_lines_requests(spark, run, messy_folder, tmp_path):
    bodies = [made_up.DEFAULT_FEATURES, made_up.make_payload(), "{"]
    model_path = f"{messy_folder}/model_trees.parquet"
    requests = [
        {"request_id": i, "received_at": "2018-06-01T10:00:00", "payload": body}
        for i, body in enumerate(bodies)
    ]
    for name, lines in (("log", map(json.dumps, requests)), ("bare", bodies[1:])):
        (tmp_path / name).mkdir()
        (tmp_path / name / "requests.jsonl").write_text("\n".join(lines))

    common_args = (
        "--requests",
        tmp_path / "log",
        "--format",
        "json",
        "--model",
        model_path,
        "--output",
    )
    run(
        "stream-scores",
        *common_args,
        tmp_path / "streamed",
        "--progress",
        tmp_path / "progress",
    )
    for output_path in (
        run("score", *common_args, tmp_path / "batch"),
        str(tmp_path / "streamed"),
    ):
        errors = dict(
            spark.read.json(output_path, RESPONSE_SCHEMA)
            .select("request_id", "error")
            .collect()
        )
        assert errors == {0: None, 1: None, 2: "body"}
    output_path = run(
        "score-files",
        "--request-files",
        tmp_path / "bare",
        "--model",
        model_path,
        "--output",
        tmp_path / "lines",
    )
    assert dict(spark.read.json(output_path).select("line_no", "status").collect()) == {
        1: "success",
        2: "error",
    }


def test_model_logging_release_and_campaign_commands(
    spark, run, messy_folder, tmp_path
):
    data_args = ("--data", messy_folder)
    model_args = ("--model", f"{messy_folder}/model_trees.parquet")
    run("log-models", *data_args, *model_args, "--experiment", tmp_path / "log")
    comparison_path = run(
        "compare-runs",
        "--experiment",
        tmp_path / "log",
        "--save-to",
        tmp_path / "compared",
    )
    assert spark.read.parquet(comparison_path).count() == 3 * 9

    registry_args = ("--registry", tmp_path / "registry", "--name", "risk")
    log_path = f"{messy_folder}/score_requests.parquet"
    run("register", *model_args, *registry_args)
    run("put-in-service", *registry_args)
    tuning_args = ("--trials", 1, "--trees", 2, 2)
    decision = json.loads(
        run(
            "retrain",
            *data_args,
            *registry_args,
            "--requests",
            log_path,
            "--output",
            tmp_path / "new",
            *tuning_args,
        )
    )
    assert decision["served_version"] == 1 + (
        decision["candidate_auc"] > decision["incumbent_auc"]
    )
    assert (
        read_table(spark, f"{tmp_path}/new/responses").first().served_version
        == decision["served_version"]
    )

    run("campaign", *data_args, *model_args, "--output", tmp_path / "campaign")
    assert "prompt" in run("show", tmp_path / "campaign" / "outbox")


def test_batch_updates(spark, run, messy_folder, tmp_path):
    updates_path = f"{messy_folder}/order_updates.parquet"
    run(
        "update-orders",
        "--data",
        messy_folder,
        "--updates",
        updates_path,
        "--output",
        tmp_path,
    )
    assert_matches_sql(
        OrderStore(spark, str(tmp_path)).read(),
        messy_folder,
        sql.statement("updated_orders"),
    )
    run(
        "load-reviews",
        "--review-files",
        f"{messy_folder}/review_files.parquet",
        "--output",
        tmp_path,
    )
    assert read_table(spark, f"{tmp_path}/reviews").count() == 5


def test_strict_updates_fail_before_merge(spark, messy_folder, tmp_path, capsys):
    input_args = [
        "--data",
        messy_folder,
        "--updates",
        f"{messy_folder}/order_updates.parquet",
    ]
    assert (
        main(["update-orders", *input_args, "--output", str(tmp_path), "--strict"]) == 1
    )
    assert "has bad time text" in capsys.readouterr().err
    assert [
        write.kind for write in OrderStore(spark, str(tmp_path)).table.writes()
    ] == ["full"]


def test_stream_terminates_after_processing_available_data(
    spark, run, messy_folder, tmp_path
):
    open_shop(spark, messy_folder).reviews.write.parquet(str(tmp_path / "inbox"))
    path_args = (
        "--reviews",
        tmp_path / "inbox",
        "--output",
        tmp_path / "output",
        "--progress",
        tmp_path / "progress",
    )
    run(
        "stream-statistics", "--data", messy_folder, "--as-of", "2018-06-01", *path_args
    )
    stats_df = read_table(spark, str(tmp_path / "output")).drop(
        "n_on_time", "n_delayed"
    )
    assert_matches_sql(stats_df, messy_folder, sql.statement("delivery_review_stats"))


def test_missing_inputs_report_error_and_write_nothing(spark, tmp_path, capsys):
    assert (
        main(["analyze", "--csv", str(tmp_path), "--output", str(tmp_path / "output")])
        == 1
    )
    assert capsys.readouterr().err.count(".csv") == 6 and not list(tmp_path.iterdir())


def test_materialize_writes_to_shared_checkpoint_folder(spark):
    folder = ensure_checkpoint_folder(spark).removeprefix("file:")
    assert all(
        Path(folder).name in path for path in materialize(spark.range(1)).inputFiles()
    )


def test_cluster_without_checkpoint_folder_raises():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        ensure_checkpoint_folder(cluster_session)
