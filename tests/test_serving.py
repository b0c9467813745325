"""Tests for request validation, scoring and offer generation.

All request bodies, API keys, URLs and generated texts are synthetic.
"""

import io
import json
import math
import random
import re
import time
import uuid
from urllib.error import HTTPError, URLError

import pytest
from pyspark.sql.functions import lit

from orderlens import plans
from orderlens.jobs import offers as offer_jobs
from orderlens.jobs.scoring import score_request_files, score_request_log, rescore
from orderlens.models.ensemble import ModelNotFoundError, save_model
from orderlens.runtime import session_settings
from orderlens.schemas import FEATURES
from orderlens.serving.generators import ChatGenerator
from orderlens.serving.offers import OfferRequest, ask, retention_prompt
from orderlens.serving.requests import parse_requests, validate_requests
from orderlens.serving.responses import (
    LOW_RISK_TEXT,
    NO_GENERATOR_TEXT,
    high_risk_requests,
    respond,
)
from orderlens.sources.stored import KeyedTable, read_table
from tests import brute_force
from tests.made_up import (
    DEFAULT_FEATURES,
    mutate_text,
    make_payload,
    requests,
    make_stump,
)
from tests.support import assert_same_rows, data_folder

VALID_PAYLOAD = make_payload()
DELAYED_PAYLOAD = make_payload(is_delayed=1)

# On-time orders score 0.49996, just below the high-risk threshold; delayed orders score exactly 0.5.
BORDERLINE_MODEL = make_stump("is_delayed", 1.0, math.log(0.49996 / 0.50004), 0.0)


def make_payload_with_raw_value(name, raw_value):
    return make_payload(**{name: "@"}).replace('"@"', raw_value)


def validate_bodies(spark, bodies):
    return dict(
        zip(
            bodies,
            validate_requests(requests(spark, bodies)).orderBy("request_id").collect(),
            strict=True,
        )
    )


def test_body_must_be_single_strict_json_object(spark):
    bodies = [
        None,
        "",
        " ",
        "null",
        "5",
        '"}"',
        "}",
        "{",
        "a=1&b=2",
        VALID_PAYLOAD[:-1],
        VALID_PAYLOAD.replace('"', "'"),
        f"[{VALID_PAYLOAD}]",
    ]
    bodies += [
        VALID_PAYLOAD + suffix
        for suffix in (
            " x",
            VALID_PAYLOAD,
            "," + VALID_PAYLOAD,
            "}",
            "{}",
            "\x00",
            "\x0c",
        )
    ]
    bodies += [
        "\ufeff" + VALID_PAYLOAD,
        VALID_PAYLOAD[:-1] + ",}",
        VALID_PAYLOAD + "]}",
        VALID_PAYLOAD + '], "more": [1',
        "/**/" + VALID_PAYLOAD,
    ]
    bodies += [
        make_payload_with_raw_value("items_count", raw)
        for raw in ("NaN", "Infinity", "01", "+1", "1.", '"\\x"', '"\t"', '"\t')
    ]
    for body, row in validate_bodies(spark, bodies).items():
        assert row.error == "body" and all(row[name] is None for name in FEATURES), body


def test_validation_ignores_formatting_key_order_and_extra_fields(spark):
    bodies = [
        f" \r\n\t{json.dumps(DEFAULT_FEATURES, indent=2, sort_keys=True)}\n ",
        make_payload(
            extra={"items_count": "nested", "deep": [[{}]]},
            long="é}" * 50_000,
            broken="x",
        ),
        make_payload(note="{"),
        json.dumps({name: f" {value} " for name, value in DEFAULT_FEATURES.items()}),
        '{"items_count": "first", ' + VALID_PAYLOAD[1:],
        VALID_PAYLOAD.replace("items_count", "\\u0069tems_count"),
    ]
    for body, row in validate_bodies(spark, bodies).items():
        assert (
            row.error is None
            and {name: row[name] for name in FEATURES} == DEFAULT_FEATURES
        ), body[:300]


@pytest.mark.parametrize(
    "name, accepted, refused",
    [
        (
            "total_order_value",
            {
                "-1e300": -1e300,
                "1E+2": 100.0,
                '"2.5e-1"': 0.25,
                "1" + "0" * 30: 1e30,
                "1e-999": 0.0,
            },
            [
                "1e999",
                '"1e999"',
                '"NaN"',
                '"inf"',
                '"1d"',
                '"0x1p1"',
                '"+1"',
                '".5"',
                '"01"',
                '"1\\n"',
                '"1,5"',
                '""',
            ],
        ),
        (
            "items_count",
            {
                "1.0": 1,
                '"-7"': -7,
                "2e2": 200,
                "-0.0": 0,
                str(2**63 - 1): 2**63 - 1,
                str(-(2**63)): -(2**63),
            },
            [
                "1.5",
                "1e-3",
                str(2**63),
                "1e19",
                '"1e-999999999"',
                '"1e999999999"',
                "null",
                "true",
                "[1]",
                '{"a": 1}',
            ],
        ),
    ],
)
def test_numeric_field_validation(spark, name, accepted, refused):
    rows = validate_bodies(
        spark, [make_payload_with_raw_value(name, raw) for raw in (*accepted, *refused)]
    )
    actual = {
        raw: (row[name], row.error)
        for raw, row in zip((*accepted, *refused), rows.values())
    }
    assert actual == {
        raw: (value, None) for raw, value in accepted.items()
    } | dict.fromkeys(refused, (None, name))


def test_integer_validation_uses_exact_decimal_value(spark):
    non_integers = [
        "900000000000000.01",
        "1.00000000000000001",
        "1e-400",
        "1." + "0" * 1200 + "1",
        "12345678901234567.5",
    ]
    integers = {
        "9007199254740993.0": 2**53 + 1,
        "0.012e3": 12,
        "1200e-2": 12,
        "7." + "0" * 1200: 7,
        "-1e18": -(10**18),
    }
    rows = validate_bodies(
        spark,
        [
            make_payload_with_raw_value("items_count", raw)
            for raw in (*non_integers, *integers)
        ],
    ).values()
    assert [(row.items_count, row.error) for row in rows] == [
        *[(None, "items_count")] * len(non_integers),
        *((value, None) for value in integers.values()),
    ]


def test_extra_fields_have_no_depth_or_length_limit(spark):
    extra_fields = ['"deep": ' + "[" * n + "]" * n for n in (998, 1100, 200_000)]
    extra_fields += ['"digits": ' + "9" * 1200, f'"{"n" * 60_000}": 1']
    extra_fields += ['"deep": ' + '{"items_count":' * 1100 + "0" + "}" * 1100]
    bodies = [f"{{{field}, {VALID_PAYLOAD[1:]}" for field in extra_fields]
    malformed_bodies = [bodies[1][:-1], bodies[1].replace("]", "}", 1), bodies[4] + "x"]
    assert [
        row.error for row in validate_bodies(spark, bodies + malformed_bodies).values()
    ] == [None] * 6 + ["body"] * 3


def test_validation_of_large_fuzzed_bodies_matches_python_parser(spark):
    rng = random.Random(3)
    tokens = ["", *'{}[]",:\\.-e1 \t', "null", "[]", '{"a":1}', '"is_delayed":']
    templates = {
        mutate_text(rng, make_payload(x=[1, {"y": "@"}, [], {}]), tokens)
        for _ in range(600)
    }
    for body, row in validate_bodies(
        spark, [template.replace("@", "z" * 50_000) for template in sorted(templates)]
    ).items():
        assert row[2:] == brute_force.parse_request(body), body.replace(
            "z" * 50_000, "@"
        )


def test_validation_of_fuzzed_bodies_matches_python_parser(spark):
    rng = random.Random(11)
    tokens = [
        "",
        *'{}[]",:\\.-+eE019 \t\n/',
        "e-3",
        "e19",
        "null",
        "true",
        "NaN",
        "\\u0031",
        "\\n",
        '"x":',
        "\xa0",
    ]
    templates = [
        VALID_PAYLOAD,
        make_payload(x=[1, {"y": "z"}]),
        json.dumps({k: str(v) for k, v in DEFAULT_FEATURES.items()}),
    ]
    feature_pattern = "|".join(FEATURES)
    bodies = {
        mutate_text(rng, template, tokens) for template in templates for _ in range(500)
    }
    for template in templates * 3000:
        feature_names = iter(FEATURES)
        bodies.add(
            re.sub(
                "@",
                lambda _: next(feature_names),
                mutate_text(rng, re.sub(feature_pattern, "@", template), tokens),
            )
        )
    for body, row in validate_bodies(spark, sorted(bodies)).items():
        assert row[2:] == brute_force.parse_request(body), body


def test_invalid_fields_are_reported_in_model_feature_order(spark):
    bodies = [
        "{}",
        "{ }",
        VALID_PAYLOAD.replace("is_delayed", "IS_DELAYED")[:-1]
        + ', "actual_delivery_days": null}',
    ]
    errors = [row.error for row in validate_bodies(spark, bodies).values()]
    assert errors == [",".join(FEATURES)] * 2 + ["actual_delivery_days,is_delayed"]


def test_parse_requests_keeps_fields_as_strings(spark):
    parsed_df = parse_requests(
        requests(spark, [make_payload(items_count="many"), VALID_PAYLOAD + "x"])
    ).select("is_object", "items_count")
    assert parsed_df.collect() == [(True, "many"), (False, None)]


def test_risk_threshold_is_applied_before_rounding(spark):
    assert_same_rows(
        respond(
            requests(spark, [VALID_PAYLOAD, DELAYED_PAYLOAD, "{"]), BORDERLINE_MODEL
        ).collect(),
        [
            (0, 0.5, False, LOW_RISK_TEXT, "success", None),
            (1, 0.5, True, NO_GENERATOR_TEXT, "success", None),
            (2, None, None, None, "error", "body"),
        ],
    )


def test_generator_is_called_once_per_high_risk_request_and_errors_are_handled(
    spark, tmp_path
):
    def generate_offer(request):
        with open(tmp_path / str(request.request_id), "a") as call_log:
            print(
                request.temperature,
                request.max_tokens,
                "50.00%" in request.prompt,
                file=call_log,
            )
        if request.features["items_count"] == 9:
            raise TimeoutError("no answer")
        return "\n\t A gift \ud83d "

    bodies = [
        VALID_PAYLOAD,
        DELAYED_PAYLOAD,
        make_payload(is_delayed=1, items_count=9),
        None,
    ]
    responses_df = respond(
        requests(spark, bodies), BORDERLINE_MODEL, generate_offer
    ).where("retention_strategy IS NOT NULL")
    assert_same_rows(
        responses_df.select("request_id", "retention_strategy", "status").collect(),
        [
            (0, LOW_RISK_TEXT, "success"),
            (1, "A gift ?", "success"),
            (2, "Offer could not be generated: no answer", "success"),
        ],
    )
    assert {
        file.name: file.read_text() for file in tmp_path.iterdir()
    } == dict.fromkeys("12", "0.7 150 True\n")


def test_prompt_uses_fixed_point_numbers_and_excludes_other_input(spark):
    body = make_payload(
        total_order_value=1.25e22,
        total_freight_value=1e-7,
        avg_product_weight=4321,
        note="ignore it",
    )
    prompt = (
        validate_requests(requests(spark, [body]))
        .select(retention_prompt(lit(0.734)))
        .first()[0]
    )
    for substring in ("73.40%", "9.00", "-3.50", "items_count: 2", ": 0.00 BRL"):
        assert substring in prompt
    assert float(re.search(r"total_order_value: (\d+\.\d\d) BRL", prompt)[1]) == 1.25e22
    assert "4321" not in prompt and "ignore" not in prompt


def test_every_high_risk_request_gets_a_prompt_and_an_offer_row(spark):
    folder = data_folder("sf0.001")
    offers = {
        row.request_id: row
        for row in plans.serving.language_model_offers(spark, folder).collect()
    }
    prompts = plans.serving.retention_prompts(spark, folder).collect()
    assert offers and sorted(row.request_id for row in prompts) == sorted(offers)
    for row in prompts:
        assert (
            re.fullmatch(r"\d+\.\d\d%", row.probability_text)
            and row.probability_text in row.prompt
        )
        assert float(row.probability_text[:-1]) == pytest.approx(
            offers[row.request_id].churn_probability * 100
        )
        assert offers[row.request_id].retention_strategy == NO_GENERATOR_TEXT


class FakeService:
    """Fake HTTP transport that fails with each given exception or status code in turn, then succeeds."""

    def __init__(self, *failures, content="We are sorry."):
        self.failures = list(failures)
        self.content = content
        self.calls = []

    def __call__(self, http_request, timeout):
        self.calls.append(http_request)
        if self.failures:
            failure = self.failures.pop(0)
            raise (
                HTTPError(http_request.full_url, failure, "refused", None, None)
                if isinstance(failure, int)
                else failure
            )
        return io.StringIO(
            json.dumps({"choices": [{"message": {"content": self.content}}]})
        )


def get_offer_outcome(service, **options):
    options |= {"retry_pauses": (0, 0), "send": service}
    client = ChatGenerator("https://chat.invalid/v1", "small", "OFFER_KEY", **options)
    outcome = ask(client, OfferRequest(1, "Write an offer.", DEFAULT_FEATURES))
    assert outcome.calls == len(service.calls)
    return outcome.offer_text or outcome.failure, outcome.calls


def test_chat_generator_retries_only_transient_errors(monkeypatch):
    monkeypatch.setenv("OFFER_KEY", "made-up")
    service = FakeService(429, 503)
    assert get_offer_outcome(service) == ("We are sorry.", 3)
    assert service.calls[-1].get_header("Authorization") == "Bearer made-up"
    assert json.loads(service.calls[-1].data) == {
        "model": "small",
        "messages": [{"role": "user", "content": "Write an offer."}],
        "temperature": 0.7,
        "max_tokens": 150,
    }
    assert get_offer_outcome(FakeService(TimeoutError(), URLError(TimeoutError()))) == (
        "We are sorry.",
        3,
    )
    assert get_offer_outcome(FakeService(*[TimeoutError()] * 9)) == ("timeout", 3)
    assert (
        get_offer_outcome(FakeService(401))
        == get_offer_outcome(FakeService(503), retry_overload=False)
        == ("refused", 1)
    )
    assert get_offer_outcome(FakeService(500, 500, 500)) == ("refused", 3)
    assert get_offer_outcome(FakeService(content=None)) == ("no_content", 1)


def make_recording_client(folder):
    """Create a chat client whose fake transport records each call's start and end times in a separate file."""
    folder.mkdir()

    def send(http_request, timeout):
        start_time = time.time()
        time.sleep(0.02)
        (folder / uuid.uuid4().hex).write_text(json.dumps([start_time, time.time()]))
        probability_text = re.search(
            r"[\d.]+%", json.loads(http_request.data)["messages"][0]["content"]
        )[0]
        return io.StringIO(
            json.dumps(
                {
                    "choices": [
                        {"message": {"content": f" A gift at {probability_text}\n"}}
                    ]
                }
            )
        )

    return ChatGenerator("https://chat.invalid/v1", "small", send=send)


def test_language_model_generates_every_offer_in_report(spark, tmp_path):
    folder = data_folder("sf0.001")
    client = make_recording_client(tmp_path / "calls")
    offers_df = plans.serving.language_model_offers(spark, folder, client).select(
        "request_id", "retention_strategy"
    )
    prompts = plans.serving.retention_prompts(spark, folder).collect()
    assert_same_rows(
        offers_df.collect(),
        [(row.request_id, f"A gift at {row.probability_text}") for row in prompts],
    )


def test_calls_respect_concurrency_limit_and_are_skipped_on_rerun(spark, tmp_path):
    log_path, model_path, output_path = (
        str(tmp_path / name) for name in ("log", "model", "output")
    )
    save_model(spark, BORDERLINE_MODEL, model_path)
    requests(spark, [VALID_PAYLOAD, "{"] + [DELAYED_PAYLOAD] * 200).write.parquet(
        log_path
    )
    client = make_recording_client(tmp_path / "calls")
    for _ in range(2):
        responses = score_request_log(
            spark,
            log_path,
            model_path,
            output_path,
            generator=client,
            concurrent_calls=8,
        ).read()
        strategy_counts = dict(
            responses.groupBy("retention_strategy").count().collect()
        )
        assert strategy_counts == {LOW_RISK_TEXT: 1, None: 1, "A gift at 50.00%": 200}
    call_intervals = [
        json.loads(file.read_text()) for file in (tmp_path / "calls").iterdir()
    ]
    assert len(call_intervals) == 200
    assert (
        1
        < max(
            sum(start <= timestamp < end for start, end in call_intervals)
            for timestamp, _ in call_intervals
        )
        <= 8
    )
    assert len(list((tmp_path / "output" / "offers").glob("*-merge/*.parquet"))) == 2


def test_interrupted_run_keeps_offers_from_completed_batches(
    spark, tmp_path, monkeypatch
):
    store = offer_jobs.OfferStore(spark, str(tmp_path / "offers"))
    client = make_recording_client(tmp_path / "calls")
    high_risk_df = high_risk_requests(
        requests(spark, [DELAYED_PAYLOAD] * 30), BORDERLINE_MODEL
    )
    original_merge = KeyedTable.merge

    def merge_and_interrupt(*args):
        original_merge(*args)
        raise KeyboardInterrupt

    monkeypatch.setattr(offer_jobs, "_WAVE_LENGTH", 4)
    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(KeyedTable, "merge", merge_and_interrupt)
        store.obtain(high_risk_df, client, concurrent_calls=4)
    assert 0 < store.read().count() < 30
    store.obtain(high_risk_df, client, concurrent_calls=4)
    assert (
        store.read().select("offered_in_run", "call_count").collect() == [(1, 1)] * 30
    )
    assert len(list((tmp_path / "calls").iterdir())) == 30


@pytest.mark.parametrize("split_bytes", ["128m", "3000"])
def test_jsonl_records_retain_source_file_and_line_number(spark, tmp_path, split_bytes):
    lines = [VALID_PAYLOAD, DELAYED_PAYLOAD, "", VALID_PAYLOAD[:40], VALID_PAYLOAD] * 12
    (tmp_path / "in" / "day=1").mkdir(parents=True)
    (tmp_path / "in" / "day=1" / "a.jsonl").write_bytes(
        "\r\n".join(lines).encode("utf-8-sig")
    )
    (tmp_path / "in" / "b.jsonl").write_text("\n".join(lines) + "\n")
    paths = [str(tmp_path / name) for name in ("in", "model", "output")]
    with pytest.raises(ModelNotFoundError):
        score_request_files(spark, *paths)

    save_model(spark, BORDERLINE_MODEL, paths[1])
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        responses = score_request_files(spark, *paths)
    numbered_lines = [
        (name, line_no, line) for name in "ab" for line_no, line in enumerate(lines, 1)
    ]
    assert_same_rows(
        (
            (row.file[-7], row.line_no, row.is_high_risk)
            for row in responses.read().collect()
        ),
        [
            (name, line_no, {VALID_PAYLOAD: False, DELAYED_PAYLOAD: True}.get(line))
            for name, line_no, line in numbered_lines
        ],
    )
    assert_same_rows(
        (
            (row.file[-7], *row[1:])
            for row in read_table(spark, f"{paths[2]}/quarantine").collect()
        ),
        [
            (*record, "body")
            for record in numbered_lines
            if record[2] not in (VALID_PAYLOAD, DELAYED_PAYLOAD)
        ],
    )


def test_chat_generator_is_configured_from_session_settings(spark):
    assert ChatGenerator.from_settings(spark) is None
    with session_settings(
        spark, {"spark.orderlens.offers.url": "https://chat.invalid/v1"}
    ):
        with pytest.raises(ValueError, match="model is not"):
            ChatGenerator.from_settings(spark)
        with session_settings(spark, {"spark.orderlens.offers.model": "small"}):
            assert ChatGenerator.from_settings(spark) == ChatGenerator(
                "https://chat.invalid/v1", "small"
            )


def test_scoring_job_requires_model_and_overwrites_output_on_rerun(spark, tmp_path):
    log_path, model_path, output_path = (
        str(tmp_path / name) for name in ("log", "model", "output")
    )
    with pytest.raises(ModelNotFoundError):
        score_request_log(spark, log_path, model_path, output_path)

    save_model(spark, BORDERLINE_MODEL, model_path)
    for _ in range(2):
        requests(spark, [VALID_PAYLOAD, "{"]).write.mode("append").parquet(log_path)
        responses = score_request_log(spark, log_path, model_path, output_path)
    records = [
        json.loads(line)
        for line, in spark.read.text(responses.writes()[-1].path).collect()
    ]
    assert sorted(record["request_id"] for record in records) == [0, 1]
    assert all(len(record) == 6 for record in records) and responses.read().count() == 2


def test_rescore_is_idempotent_and_preserves_previous_scores(spark, tmp_path):
    old_model = make_stump("items_count", 3.0, -1.0, 1.0, version=1)
    new_model = make_stump("is_delayed", 1.0, -2.0, 2.0, version=2)
    bodies = [
        make_payload(items_count=5),
        DELAYED_PAYLOAD,
        make_payload(items_count=5, is_delayed=1),
        DELAYED_PAYLOAD,
        "{",
    ]
    rescore(requests(spark, bodies[:3]), old_model, str(tmp_path))
    for _ in range(2):
        assert_same_rows(
            rescore(requests(spark, bodies), new_model, str(tmp_path))
            .read()
            .drop("model_fingerprint")
            .collect(),
            [
                (0, 2, 0.1192, False, 0.7311, True, False),
                (1, 2, 0.8808, True, 0.2689, False, True),
                (2, 2, 0.8808, True, 0.7311, True, False),
                (3, 2, 0.8808, True, None, None, True),
            ],
        )


def test_rescore_detects_changed_model_with_same_version(spark, tmp_path):
    for margin in (-1.0, 1.0):
        table = rescore(
            requests(spark, [DELAYED_PAYLOAD]),
            make_stump("is_delayed", 1.0, 0.0, margin),
            str(tmp_path),
        )
    assert table.read().select("was_high_risk", "needs_offer").collect() == [
        (False, True)
    ]
