"""Selection and routing of pending inbox events.

Routing is a column, not a loop: each event gets its branch from a
``when`` chain, and each branch is a filter of the same frame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edi_spark import config
from edi_spark.config import DEFAULT_CONFIG, EdiConfig
from edi_spark.functions.text import code_key

PENDING_COLUMNS = ("event_id", "box_id", "party_id", "event_time", "event_type", "event_json", "document_xml")


def pending_events(inbox: DataFrame) -> DataFrame:
    """Unprocessed events, one per event id; earlier failures are selected again.

    The flag filter reaches the Parquet scan as a pushed predicate.
    """
    return inbox.filter(~F.col("is_processed")).dropDuplicates(["event_id"])


def route_column(cfg: EdiConfig = DEFAULT_CONFIG) -> Column:
    """'process', 'acknowledge' or 'error' from the event type."""
    t = code_key(F.col("event_type"))
    acks = [a.lower() for a in cfg.acknowledged_types]
    return (
        F.when(t == config.INBOX_MESSAGE_EVENT.lower(), F.lit("process"))
        .when(t.isin(*acks), F.lit("acknowledge"))
        .otherwise(F.lit("error"))
    )


def route_events(pending: DataFrame, cfg: EdiConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each pending event with its route and, for errors, UNKNOWN_EVENT_TYPE."""
    route = route_column(cfg)
    return pending.select(
        "event_id", "event_type", route.alias("route"),
        F.when(route == "error", F.lit("UNKNOWN_EVENT_TYPE")).alias("code"),
    )


def acknowledge_events(pending: DataFrame, cfg: EdiConfig = DEFAULT_CONFIG) -> DataFrame:
    """Pending events of the acknowledged types, completed with no other effect."""
    return pending.filter(route_column(cfg) == "acknowledge").select(
        "event_id", "event_type", F.lit("acknowledged").alias("outcome"), F.lit(True).alias("is_processed")
    )


def format_passes(cfg: EdiConfig = DEFAULT_CONFIG) -> Column:
    """A missing format passes; otherwise only the supported dialect does."""
    fmt = F.col("message_format")
    return fmt.isNull() | F.coalesce(code_key(fmt) == cfg.supported_format.lower(), F.lit(False))


def format_gate(events: DataFrame, cfg: EdiConfig = DEFAULT_CONFIG) -> DataFrame:
    """Inbox messages checked against the supported format.

    ``events`` carries the event-meta columns and ``route``.
    """
    ok = format_passes(cfg)
    return events.filter((F.col("route") == "process") & ~F.col("bad_event")).select(
        "event_id", "message_format", ok.alias("passes"),
        F.when(~ok, F.lit("UNSUPPORTED_FORMAT")).alias("code"),
    )


def document_branch() -> Column:
    """'ORDRSP', 'DESADV', 'STSMSG' or 'error' from the event's document type."""
    t = F.col("document_type")
    return F.when(t.isin(config.ORDRSP, config.DESADV, config.STSMSG), t).otherwise(F.lit("error"))


def route_documents(events: DataFrame) -> DataFrame:
    """Supported messages dispatched by the event's document type (not the XML header's)."""
    branch = document_branch()
    detail = F.concat(F.lit("Unknown document type in event: "), F.col("event_json"))
    return events.select(
        "event_id", "document_type", branch.alias("branch"),
        F.when(branch == "error", F.lit("UNKNOWN_DOCUMENT_TYPE")).alias("code"),
        F.when(branch == "error", detail).alias("detail"),
    )
