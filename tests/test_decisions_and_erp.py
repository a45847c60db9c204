"""Tests for approval decisions and ERP integration, using synthetic requests and replies."""

import json
import re
from decimal import Decimal
from pathlib import Path

from shelfprice.operators import decisions, erp
from shelfprice.plans import erp as erp_jobs
from shelfprice.sources import schemas
from shelfprice.sources.schemas import DECISION_EVENTS, ERP_REPLIES
from tests.builders import TODAY, utc_timestamp, day, write_input
from tests.support import collect_by_key, collect_sorted_column, collect_records


def build_reply_body(record_number=None, *messages):
    tables = {
        "RETURN": list(messages),
        "CONDITIONRECORDS": [{"COND_REC_NO": record_number}],
    }
    return json.dumps({"TABLES": tables})


def collect_statuses(decisions_df):
    return [
        status
        for _, status in sorted(
            collect_by_key(decisions_df, "decision_id", "status").items()
        )
    ]


def test_rejected_requests_do_not_block_later_approvals(make):
    events_df = make(
        DECISION_EVENTS,
        {"discount_pct": None},
        {"discount_pct": 0.55},
        {"discount_pct": 0.55, "manager_override": True},
        {"discount_pct": 0.30},
        {"discount_pct": 0.55},
        {"item_id": ""},
    )
    assert collect_statuses(
        decisions.assign_approval_status(events_df.union(events_df))
    ) == [
        "invalid",
        "manager_approval_required",
        "zmkd_queued",
        "already_applied",
        "manager_approval_required",
        "invalid",
    ]


def test_approvals_are_deduplicated_by_key(make):
    events_df = make(
        DECISION_EVENTS,
        {"store_id": None, "ts": utc_timestamp("23:59:59")},
        {"store_id": "BE01", "ts": utc_timestamp("00:00"), "discount_pct": 0.5},
        {"store_id": "BE01", "ts": utc_timestamp("00:00", 1), "discount_pct": -0.1},
        {"store_id": ""},
    )
    queued = decisions.QUEUED
    duplicate = decisions.ALREADY_APPLIED
    assert collect_statuses(decisions.assign_approval_status(events_df)) == [
        duplicate,
        queued,
        queued,
        queued,
    ]
    by_item_df = decisions.assign_approval_status(events_df, key=["item_id"])
    assert collect_statuses(by_item_df) == [duplicate, queued, duplicate, duplicate]
    assert set(collect_sorted_column(by_item_df, "applied_decision_id")) == {2}


def test_parse_replies_extracts_outcome_record_number_and_error(make):
    lock_error = {"TYPE": "E", "ID": "V1", "NUMBER": "042", "MESSAGE": "locked"}
    replies_df = make(
        ERP_REPLIES,
        {"reply_body": build_reply_body(12345, {"TYPE": "W"}, {"TYPE": "e"})},
        {"reply_body": build_reply_body("123456789012")},
        {"reply_body": build_reply_body("")},
        {"reply_body": build_reply_body("1", lock_error, {"TYPE": "S"}, {"TYPE": "A"})},
        {"reply_body": build_reply_body("1") + " <html>"},
        {"reply_body": None},
        {"reply_body": build_reply_body("1", lock_error), "http_status": None},
        {"reply_body": '{"TABLES": null, ' + build_reply_body(5)[1:]},
        {"reply_body": build_reply_body(10**39 + 1)},
        {"reply_body": "{'TABLES': null}"},
    )
    parsed_df = erp.parse_replies(replies_df)
    assert collect_by_key(
        parsed_df, "reply_id", "outcome", "condition_record", "error_message"
    ) == {
        1: ("ok", "0000012345", None),
        2: ("ok", "123456789012", None),
        3: ("ok", None, None),
        4: ("erp_error", None, "V1/042: locked; /: "),
        5: ("bad_body", None, None),
        6: ("bad_body", None, None),
        7: ("http_error", None, None),
        8: ("ok", "0000000005", None),
        9: ("ok", str(10**39 + 1), None),
        10: ("bad_body", None, None),
    }


def test_record_numbers_are_ten_digits_and_deterministic_per_item_store_and_date(make):
    def generate_record_numbers(**overrides):
        events_df = make(
            DECISION_EVENTS, *({"item_id": str(n), **overrides} for n in range(200))
        )
        records_df = erp.condition_records(decisions.assign_approval_status(events_df))
        return collect_by_key(records_df, "item_id", "condition_record")

    record_numbers = generate_record_numbers()
    assert all(
        re.fullmatch("[1-9][0-9]{9}", number) for number in record_numbers.values()
    )
    assert len(set(record_numbers.values())) == 200
    assert (
        generate_record_numbers(ts=utc_timestamp("12:00"), discount_pct=0.1)
        == record_numbers
    )


def test_outbox_contains_erp_request_payload(spark, warehouse, tmp_path):
    write_input(tmp_path, DECISION_EVENTS, {"store_id": None})
    erp_jobs.condition_outbox(spark, tmp_path, output_dir=warehouse.folder.path)
    (file,) = Path(warehouse.outbox.folder.path).rglob("*.json")
    expected_record = {
        "COND_TYPE": "ZMKD",
        "SALESORG": "1000",
        "DISTR_CHAN": "10",
        "MATERIAL": "milk",
        "PLANT": "BE01",
        "COND_UNIT": "%",
        "COND_VALUE": "30.00",
        "VALID_FROM": "20260304",
        "VALID_TO": "20260305",
        "CALC_TYPE": "A",
    }
    assert json.loads(file.read_bytes()) == {
        "decision_id": 1,
        "request": {
            "FUNCTION": "BAPI_PRICES_CONDITIONS",
            "IMPORT": {"PI_CONDITION_TABLE": "A004"},
            "TABLES": {"CONDITIONRECORDS": [expected_record]},
        },
    }


def test_successful_retry_replaces_failed_condition_record(spark, warehouse, tmp_path):
    write_input(
        tmp_path, DECISION_EVENTS, {}, {"discount_pct": 0.4}, {}, {"item_id": "ham"}
    )
    write_input(
        tmp_path,
        ERP_REPLIES,
        {"decision_id": 1, "http_status": 503},
        {"decision_id": 2, "reply_body": build_reply_body(77)},
        {"decision_id": 2, "http_status": 503, "reply_ts": utc_timestamp("09:00")},
        {"decision_id": 3, "reply_body": build_reply_body(88)},
    )
    output_dir = warehouse.folder.path
    erp_jobs.condition_records(spark, tmp_path, output_dir=output_dir)
    erp_jobs.reconcile_responses(spark, tmp_path, output_dir=output_dir)
    write_back_df = erp_jobs.approval_write_back(spark, tmp_path, output_dir=output_dir)
    erp_jobs.condition_records(spark, tmp_path, output_dir=output_dir)

    assert collect_statuses(write_back_df) == [
        "bapi_error",
        "zmkd_queued",
        "already_applied",
        "awaiting_reply",
    ]
    assert collect_sorted_column(warehouse.retries.read(), "decision_id") == [1]
    failures_df = warehouse.write_back_failures.read()
    assert collect_by_key(failures_df, "decision_id", "error_message") == {
        1: "http_error"
    }
    (record,) = collect_records(warehouse.conditions.read().filter("item_id = 'milk'"))
    assert (record["condition_record"], record["discount_pct"]) == (
        "0000000077",
        Decimal("0.4"),
    )
    assert (record["valid_from"], record["valid_to"]) == (TODAY, day(1))


def test_record_is_confirmed_only_after_successful_reply(spark, warehouse, tmp_path):
    write_input(tmp_path, DECISION_EVENTS, *({"item_id": item} for item in "abc"))
    replies = [
        {"reply_body": build_reply_body(77)},
        {"decision_id": 2, "http_status": 503},
    ]
    write_input(tmp_path, ERP_REPLIES, *replies)
    for job in (erp_jobs.condition_records, erp_jobs.approval_write_back) * 2:
        job(spark, tmp_path, output_dir=warehouse.folder.path)
    stored = collect_by_key(
        warehouse.conditions.read(), "item_id", "state", "condition_record"
    )
    assert (stored["a"], stored["b"]) == (("confirmed", "0000000077"), ("failed", None))
    assert stored["c"][0] == "provisional"


def test_dispatch_sends_retry_once_and_skips_held_approvals(spark, warehouse, tmp_path):
    def dispatch(*events):
        write_input(tmp_path, DECISION_EVENTS, *events)
        result_df = erp_jobs.dispatch_approvals(
            spark, tmp_path, output_dir=warehouse.folder.path
        )
        return collect_by_key(
            result_df, "decision_id", "status", "attempt", "cond_value"
        )

    for table in (
        schemas.PRICE_CONDITIONS,
        schemas.STOCK_CHANGES,
        schemas.EXPIRY_CHANGES,
    ):
        write_input(tmp_path, table, {})
    future_cost = {"unit_cost": 9, "valid_from": day(1)}
    write_input(tmp_path, schemas.UNIT_COSTS, {"unit_cost": 1.3333}, future_cost)
    write_input(tmp_path, ERP_REPLIES, {"http_status": 503}, {"decision_id": 2})
    assert dispatch({}) == {1: ("bapi_error", 1, "30.00")}

    below_floor = {"discount_pct": 0.4}
    with_override = {"discount_pct": 0.4, "manager_override": True}
    assert dispatch({}, below_floor, {"item_id": "ham"}, with_override, {}) == {
        1: ("bapi_error", 1, "30.00"),
        2: ("below_floor", None, None),
        3: ("not_recommended", None, None),
        4: ("awaiting_reply", 2, "40.00"),
        5: ("already_applied", None, None),
    }
    assert collect_sorted_column(warehouse.outbox.read(), "decision_id") == [1, 4]
    held_approvals = collect_by_key(
        warehouse.held_approvals.read(), "decision_id", "refusal", "floor_price"
    )
    assert held_approvals == {
        2: ("below_floor", Decimal("1.40")),
        3: ("not_recommended", None),
    }
    assert warehouse.conditions.read().count() == 0
