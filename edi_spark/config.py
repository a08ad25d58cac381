"""Business constants of the mailbox integration.

These are the values the mailbox protocol and the order system use on the
wire and in their tables.  They are configuration, not logic: a deployment
with other type names or status ids changes them here.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Event types that are completed with no effect other than being marked processed.
ACKNOWLEDGED_EVENT_TYPES = (
    "NewOutboxMessage",
    "ProcessingTimesReport",
    "MessageDelivered",
    "RecognizeMessage",
    "MessageReadByPartner",
    "MessageUndelivered",
)

# The event type that carries an inbound business document.
INBOX_MESSAGE_EVENT = "NewInboxMessage"

# Document types handled, as named in the event metadata (upper case).
ORDRSP = "ORDRSP"
DESADV = "DESADV"
STSMSG = "STSMSG"

# Root element each document type must have.
DOCUMENT_ROOTS = {ORDRSP: "eDIMessage", DESADV: "eDIMessage", STSMSG: "statusReport"}

# Outcomes of a processed event that count as success (the event is marked processed).
SUCCESS_OUTCOMES = (
    "changed",
    "accepted",
    "rejected",
    "despatched",
    "status_applied",
    "status_ignored",
    "acknowledged",
)

# Error number written with every error row.
ERROR_NUMBER = 50001

# Texts written to audit notes, status entries and delivery reports.
TEXT_CHANGED_LINE = "Changed by supplier:"
TEXT_REJECTED_LINE = "Rejected by supplier"
TEXT_ACCEPTED_LINE = "Accepted by supplier"
TEXT_ORDER_CHANGED = "Changes received from supplier"
TEXT_ORDER_REJECTED = "Rejected"
TEXT_ORDER_ACCEPTED = "Accepted"
DELIVERY_STATE = "Ok"
DELIVERY_TEXT = "Message delivered"

# Longest audit note text kept.
NOTE_TEXT_LIMIT = 4000


@dataclass(frozen=True)
class EdiConfig:
    """Deployment settings of one mailbox integration."""

    supported_format: str = "EdiXml"
    purchase_order_type: str = "tp_StoreRequests"
    status_draft: int = 1
    status_changed_or_rejected: int = 10
    status_confirmed: int = 11
    api_prefix: str = "/v1/boxes/"
    # Mailbox of a partner with no mapped one.
    default_box: str = "default"
    acknowledged_types: tuple[str, ...] = field(default=ACKNOWLEDGED_EVENT_TYPES)


DEFAULT_CONFIG = EdiConfig()
