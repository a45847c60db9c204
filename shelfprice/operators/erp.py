"""ERP write-back for markdowns: build condition records and requests, and process replies.

This module never calls the ERP. Requests go to an outbox, and replies are read from a table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    coalesce,
    col,
    count,
    count_distinct,
    date_add,
    format_string,
    get,
    greatest,
    inline,
    length,
    lit,
    lpad,
    pmod,
    struct,
    transform,
    when,
    xxhash64,
)

from shelfprice.functions.dates import format_erp_date, seconds_between
from shelfprice.functions.json_text import parse_json_strict, parse_complete_json
from shelfprice.operators import decisions
from shelfprice.operators.decisions import ALREADY_APPLIED, ITEM_STORE_DAY, QUEUED
from shelfprice.operators.joins import lookup_join
from shelfprice.operators.keys import ITEM_STORE
from shelfprice.operators.ordering import with_row_number

# ERP codes for a percentage markdown on an item in a store.
FUNCTION_NAME = "BAPI_PRICES_CONDITIONS"
CONDITION_TYPE = "ZMKD"
CONDITION_TABLE = "A004"
SALES_ORGANISATION = "1000"
DISTRIBUTION_CHANNEL = "10"
CONDITION_UNIT = "%"
CALCULATION_TYPE = "A"

# ERP message types for errors and aborts.
ERROR_TYPES = ("E", "A")
RECORD_DIGITS = 10
_MESSAGE_SCHEMA = "TYPE string, ID string, NUMBER string, MESSAGE string"

# ERP call outcomes and statuses.
OK = "ok"
ERP_ERROR = "erp_error"
FAILED = "failed"
CALL_FAILED = "bapi_error"
AWAITING_REPLY = "awaiting_reply"

# A stored condition record is provisional until the ERP has confirmed it or its call has failed.
PROVISIONAL = "provisional"
CONFIRMED = "confirmed"

# The ERP reply deadline, and request statuses relative to it.
DEADLINE_SECONDS = 30
ANSWERED = "answered"
OVERDUE = "overdue"
WAITING = "waiting"


def condition_record_fields(record_number: Column) -> dict[str, Column]:
    """Return the columns of an approval's condition record, valid through the next day."""
    return {
        "condition_record": record_number,
        "condition_type": lit(CONDITION_TYPE),
        "condition_table": lit(CONDITION_TABLE),
        "discount_pct": col("discount_pct"),
        "valid_from": col("decision_date"),
        "valid_to": last_valid_date(),
    }


def last_valid_date() -> Column:
    """Return the inclusive end date of a markdown's validity period."""
    return date_add("decision_date", 1)


def condition_records(approvals: DataFrame) -> DataFrame:
    """Build a condition record per queued approval, with null fields for already-applied ones.

    The provisional number is a hash of item, store and date, so it is stable across runs.
    Numbers can collide: use those three columns as the join key instead.
    """
    min_number = 10 ** (RECORD_DIGITS - 1)
    record_number = (
        min_number + pmod(xxhash64(*ITEM_STORE_DAY), lit(9 * min_number))
    ).cast("string")
    is_queued = col("status") == QUEUED
    return approvals.filter(col("status").isin(QUEUED, ALREADY_APPLIED)).select(
        "decision_id",
        *ITEM_STORE,
        "status",
        *(
            when(is_queued, value).alias(name)
            for name, value in condition_record_fields(record_number).items()
        ),
    )


def build_request_documents(queued: DataFrame) -> DataFrame:
    """Build the ERP payload for each queued approval as a nested ``request`` struct."""
    fields = {
        "COND_TYPE": lit(CONDITION_TYPE),
        "SALESORG": lit(SALES_ORGANISATION),
        "DISTR_CHAN": lit(DISTRIBUTION_CHANNEL),
        "MATERIAL": col("item_id"),
        "PLANT": col("store_id"),
        "COND_UNIT": lit(CONDITION_UNIT),
        "COND_VALUE": (col("discount_pct") * 100).cast("decimal(7,2)").cast("string"),
        "VALID_FROM": format_erp_date("decision_date"),
        "VALID_TO": format_erp_date(last_valid_date()),
        "CALC_TYPE": lit(CALCULATION_TYPE),
    }
    request = _struct(
        FUNCTION=lit(FUNCTION_NAME),
        IMPORT=_struct(PI_CONDITION_TABLE=lit(CONDITION_TABLE)),
        TABLES=_struct(CONDITIONRECORDS=array(_struct(**fields))),
    )
    return queued.select("decision_id", request.alias("request"), "decision_date")


def flatten_requests(documents: DataFrame) -> DataFrame:
    """Flatten the output of ``build_request_documents`` into columns with lower-case names."""
    flattened = documents.select(
        "decision_id",
        col("request.FUNCTION").alias("function_name"),
        col("request.IMPORT.PI_CONDITION_TABLE").alias("condition_table"),
        inline("request.TABLES.CONDITIONRECORDS"),
    )
    return flattened.toDF(*(name.lower() for name in flattened.columns))


def sent_requests(documents: DataFrame) -> DataFrame:
    """Extract the decision ID, item, store and date from ``build_request_documents`` output."""
    record = col("request.TABLES.CONDITIONRECORDS")[0]
    item_id = record["MATERIAL"].alias("item_id")
    store_id = record["PLANT"].alias("store_id")
    return documents.select("decision_id", item_id, store_id, "decision_date")


def parse_replies(replies: DataFrame) -> DataFrame:
    """Parse each reply's ``outcome`` and error messages or record number. Does not deduplicate.

    The ERP reports business errors with HTTP 200, so the body must be checked as well.
    """
    raw_body = col("reply_body")
    body = parse_json_strict(
        raw_body, "TABLES struct<RETURN array<string>, CONDITIONRECORDS array<string>>"
    )
    messages = transform(
        "body.TABLES.RETURN", lambda entry: parse_json_strict(entry, _MESSAGE_SCHEMA)
    )
    errors = F.filter(messages, lambda entry: entry["TYPE"].isin(*ERROR_TYPES))
    record = parse_json_strict(
        get("body.TABLES.CONDITIONRECORDS", 0), "COND_REC_NO string"
    )
    parsed = replies.withColumn("body", body).withColumns(
        {
            "is_object": raw_body.rlike(r"\A\s*\{")
            & parse_complete_json(raw_body).isNotNull(),
            "errors": transform(errors, _format_error_message),
            "number": record["COND_REC_NO"],
        }
    )
    outcome = (
        when(~coalesce(col("http_status").between(200, 299), lit(False)), "http_error")
        .when(~col("is_object"), "bad_body")
        .when(array_size("errors") > 0, ERP_ERROR)
        .otherwise(OK)
    )
    record_number = col("number")
    padded_number = lpad(
        record_number, greatest(length(record_number), lit(RECORD_DIGITS)), "0"
    )
    return parsed.select(
        "reply_id",
        "decision_id",
        "reply_ts",
        outcome.alias("outcome"),
        when(outcome == ERP_ERROR, array_join("errors", "; ")).alias("error_message"),
        when((outcome == OK) & (record_number != ""), padded_number).alias(
            "condition_record"
        ),
    )


def reconcile(queued: DataFrame, replies: DataFrame) -> DataFrame:
    """Reconcile sent requests with received replies, keeping unmatched rows from both sides."""
    reply_summary = parse_replies(replies).distinct().groupBy("decision_id")
    reply_summary = reply_summary.agg(
        count("*").alias("reply_count"), _effective_reply()
    )
    status = (
        when(col("item_id").isNull(), "unmatched")
        .when(col("reply").isNull(), "unanswered")
        .when(col("reply.outcome") == OK, CONFIRMED)
        .otherwise(FAILED)
    )
    return queued.join(reply_summary, "decision_id", "full").select(
        "decision_id",
        *ITEM_STORE,
        status.alias("status"),
        coalesce("reply_count", lit(0)).alias("reply_count"),
        "reply.outcome",
        "reply.condition_record",
        "reply.error_message",
    )


def resolve_approvals(approvals: DataFrame, replies: DataFrame) -> DataFrame:
    """Resolve the status of each approval from the ERP replies.

    Expects deduplicated approvals with a nullable ``refusal`` column. The first request that
    didn't fail is applied for its item, store and day, so a failed call can be retried.
    """
    effective_replies = (
        parse_replies(replies).groupBy("decision_id").agg(_effective_reply())
    )
    approvals = approvals.join(effective_replies, "decision_id", "left")
    outcome = col("reply.outcome")
    first_eligible = col("taker")
    first_eligible_by_key = (
        approvals.filter(col("refusal").isNull() & (outcome.isNull() | (outcome == OK)))
        .groupBy(*ITEM_STORE_DAY)
        .agg(F.min(decisions.decision_sort_key()).alias("taker"))
    )
    status = coalesce(
        "refusal",
        when(
            first_eligible.isNull() | (decisions.decision_sort_key() < first_eligible),
            CALL_FAILED,
        )
        .when(decisions.decision_sort_key() > first_eligible, ALREADY_APPLIED)
        .when(outcome == OK, QUEUED)
        .otherwise(AWAITING_REPLY),
    )
    resolved = lookup_join(approvals, first_eligible_by_key, ITEM_STORE_DAY).withColumn(
        "status", status
    )
    is_confirmed = col("status") == QUEUED
    is_failed = col("status") == CALL_FAILED
    record_fields = condition_record_fields(col("reply.condition_record"))
    return resolved.select(
        "decision_id",
        "ts",
        *ITEM_STORE_DAY,
        record_fields.pop("discount_pct"),
        "status",
        *(
            when(is_confirmed, value).alias(name)
            for name, value in record_fields.items()
        ),
        when(is_failed, coalesce("reply.error_message", outcome)).alias(
            "error_message"
        ),
    )


def get_requests_to_send(resolved_approvals: DataFrame) -> DataFrame:
    """Return resolved approvals to send to the ERP, with an ``attempt`` number per item-store-day."""
    to_send = resolved_approvals.filter(
        col("status").isin(CALL_FAILED, QUEUED, AWAITING_REPLY)
    )
    numbered = with_row_number(
        to_send, ITEM_STORE_DAY, ["ts", "decision_id"], "attempt"
    )
    return numbered.withColumn("attempt", col("attempt").cast("int"))


def get_reply_status(queued: DataFrame, replies: DataFrame) -> DataFrame:
    """Summarize the replies each request received within the deadline, regardless of outcome."""
    matched_replies = lookup_join(
        replies, queued.select("decision_id", "ts"), ["decision_id"], "inner"
    )
    timely_replies = (
        matched_replies.filter(
            seconds_between("ts", "reply_ts").between(0, DEADLINE_SECONDS)
        )
        .groupBy("decision_id")
        .agg(
            count_distinct("reply_id").alias("replies"),
            F.min("reply_ts").alias("first"),
        )
    )
    return queued.join(timely_replies, "decision_id", "left").select(
        "decision_id",
        *ITEM_STORE,
        "ts",
        coalesce("replies", lit(0)).alias("timely_replies"),
        col("first").alias("first_reply_ts"),
        when(col("replies") > 0, ANSWERED).otherwise(OVERDUE).alias("status"),
    )


def _effective_reply() -> Column:
    """Select a request's earliest successful reply, falling back to its latest failure."""
    reply = struct(
        "reply_ts", "reply_id", "outcome", "condition_record", "error_message"
    )
    return coalesce(F.min(when(col("outcome") == OK, reply)), F.max(reply)).alias(
        "reply"
    )


def _format_error_message(entry: Column) -> Column:
    fields = (coalesce(entry[name], lit("")) for name in ("ID", "NUMBER", "MESSAGE"))
    return format_string("%s/%s: %s", *fields)


def _struct(**fields: Column) -> Column:
    return struct(*(value.alias(name) for name, value in fields.items()))
