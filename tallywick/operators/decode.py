"""Decode raw feed messages into incident records and set the bad ones aside."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywick.functions.decoding import is_blank, is_json, parse_record, wrong_fields
from tallywick.schema import INCIDENT_COLUMNS

DECODED_FLAG = "decoded"


def flag_messages(feed: DataFrame, payload: str = "payload") -> DataFrame:
    """Every feed column, the 28 decoded fields and a ``decoded`` flag.

    Each payload is parsed once; callers split the result with
    :func:`decoded_records` and :func:`bad_messages`, or count both sides.
    Fields are null on rows that do not decode.
    """
    # The parse is evaluated once per row inside a one-element explode: a
    # filter on the decoded flag cannot be pushed below a generator, so the
    # optimizer cannot copy the parse into the filter and run it twice.
    once = feed.select(*[F.col(c) for c in feed.columns], F.explode(parse_record(F.col(payload))).alias("_record"))
    return once.select(
        *[F.col(c) for c in feed.columns],
        *[F.col(f"_record.{name}") for name in INCIDENT_COLUMNS],
        F.col("_record.decodes").alias(DECODED_FLAG),
    )


def decoded_records(flagged: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Rows of a flagged feed that decode: ``keep`` columns, then the 28 fields."""
    keep = ["feed_offset", "arrival_ts"] if keep is None else keep
    return flagged.where(F.col(DECODED_FLAG)).select(*keep, *INCIDENT_COLUMNS)


def bad_messages(flagged: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Rows of a flagged feed that do not decode, with the raw columns unchanged."""
    keep = ["feed_offset", "channel", "arrival_ts", "payload"] if keep is None else keep
    return flagged.where(~F.col(DECODED_FLAG)).select(*keep)


def decode_feed(feed: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Decode every message and keep those that decode, repeated rows included."""
    return decoded_records(flag_messages(feed), keep)


def quarantine(feed: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The messages that do not decode, unchanged."""
    return bad_messages(flag_messages(feed), keep)


def reasons(bad: DataFrame, payload: str = "payload") -> DataFrame:
    """Messages that do not decode, each with the first ``reason`` that holds and, for ``wrong_type``, its ``wrong_fields``.

    Reasons are ``blank``, ``not_json``, ``not_object`` and ``wrong_type``.
    """
    reason = (
        F.when(is_blank(F.col(payload)), "blank")
        .when(~is_json(F.col(payload)), "not_json")
        .when(~F.col(payload).rlike(r"\A[ \t\n\r]*\{"), "not_object")
        .otherwise("wrong_type")
    )
    named = bad.withColumn("reason", reason)
    return named.withColumn("wrong_fields", F.when(F.col("reason") == "wrong_type", wrong_fields(F.col(payload))))


def fail_on_bad(flagged: DataFrame) -> DataFrame:
    """Strict mode: raise on the first message that does not decode.

    ``raise_error`` stands in a filter, which no optimization drops, and runs
    inside the executors, so the job fails without a separate pass.
    """
    offset = F.coalesce(F.col("feed_offset").cast("string"), F.lit("unknown"))
    failure = F.raise_error(F.concat(F.lit("message does not decode: offset "), offset)).cast("boolean")
    return flagged.where(F.when(F.col(DECODED_FLAG), F.lit(True)).otherwise(failure))
