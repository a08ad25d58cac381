"""One processing run over the pending inbox, as a lazy DataFrame plan.

``InboxRun`` builds every intermediate of a run from the input tables.
Nothing is executed until a result is used; the per-event frame that all
branches share is persisted once, so each payload is parsed once per run.

Sequential meaning without a loop: only an applied change alters what later
events read (it rewrites lines and cuts the order's links), and every later
event on that order needs such a link.  So at most one change per order
applies in a run and it sees the starting state.  Every event is matched
against the starting state; then, per document, any event after the first
passing change is turned into ORDER_NOT_FOUND (or an ignored status report).
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edi_spark import config
from edi_spark.config import DEFAULT_CONFIG, EdiConfig
from edi_spark.operators import documents, effects, ingest, matching, reconcile, routing
from edi_spark.plans.materialize import discard, materialize, small_side
from edi_spark.sources.tables import Tables

OUTCOME_COLUMNS = ("event_id", "box_id", "event_ts", "outcome", "doc_type", "doc_id", "is_processed")


class InboxRun:
    """All intermediates and effects of one ``process_inbox`` run."""

    def __init__(self, tables: Tables, cfg: EdiConfig = DEFAULT_CONFIG, persist: bool = True,
                 landed_bodies: DataFrame | None = None, body_keys: DataFrame | None = None):
        """``landed_bodies`` and ``body_keys`` may replace what is derived from ``responses``:
        a stream keeps them in its state instead of every raw response."""
        self.t = tables
        self.cfg = cfg
        self.persist = persist
        self._landed_bodies = landed_bodies
        self._body_keys = body_keys
        self._persisted: list[DataFrame] = []

    def _keep(self, df: DataFrame) -> DataFrame:
        if self.persist:
            df = materialize(df)
            self._persisted.append(df)
        return df

    def release(self) -> None:
        """Remove the stored intermediates of this run."""
        while self._persisted:
            discard(self._persisted.pop())

    # ------------------------------------------------------------- inputs

    @cached_property
    def bodies(self) -> DataFrame:
        """The landed documents that differ from what their messages hold."""
        good = self._landed_bodies
        if good is None:
            good = ingest.good_bodies(ingest.landed_bodies(self.t.responses))
        changes = self._keep(ingest.body_changes(self.t.inbox, good))
        return self._keep(ingest.changed_bodies(good, small_side(changes) if self.persist else changes))

    @cached_property
    def attached(self) -> DataFrame:
        """The inbox, one row per event, with fetched documents attached."""
        return ingest.attach_bodies(self.t.inbox, self.bodies)

    @cached_property
    def body_keys(self) -> DataFrame:
        """(mailbox, message) pairs that have a status-200 body response."""
        keys = self._body_keys if self._body_keys is not None else ingest.body_response_keys(self.t.responses)
        return keys.distinct().withColumn("has_body_response", F.lit(True))

    @cached_property
    def events(self) -> DataFrame:
        """Pending events with metadata, route, format check and parsed document."""
        # Stored copies of an event are equal, so the flag may be tested before they are removed.
        pending = ingest.attach_bodies(self.t.inbox.filter(~F.col("is_processed")), self.bodies)
        ev = documents.add_event_meta(pending).withColumn("route", routing.route_column(self.cfg))
        ev = ev.withColumn("format_ok", routing.format_passes(self.cfg))
        ev = ev.withColumn("box_key", F.lower("box_id")).withColumn("msg_key", F.col("message_id"))
        ev = ev.join(self.body_keys, ["box_key", "msg_key"], "left").drop("box_key", "msg_key")
        ev = documents.parse_documents(ev).select(
            "event_id", "box_id", "event_json", "event_ts", "message_format", "document_type", "route", "bad_event",
            "format_ok", F.coalesce("has_body_response", F.lit(False)).alias("has_body_response"),
            F.col("document_xml").isNotNull().alias("has_document"), "doc", "root", "well_formed",
        )
        return self._keep(ev)

    # ----------------------------------------------------------- documents

    @cached_property
    def ordrsp_headers(self) -> DataFrame:
        return documents.ordrsp_headers(self.events)

    @cached_property
    def desadv_headers(self) -> DataFrame:
        return documents.desadv_headers(self.events)

    @cached_property
    def ordrsp_lines(self) -> DataFrame:
        return documents.ordrsp_lines(self.events)

    @cached_property
    def status_items(self) -> DataFrame:
        return documents.first_status_items(self.events)

    # ------------------------------------------------------------ matching

    @cached_property
    def doc_orders(self) -> DataFrame:
        """Each header event with its order. Cut here, as at ``changed_events`` and ``gate``: joins on
        the event id all run in one task, which holds memory for every one of their sorts at once."""
        heads = self.ordrsp_headers.select(
            "event_id", F.lit(config.ORDRSP).alias("document_type"), "origin_number", "origin_date"
        ).unionByName(
            self.desadv_headers.select(
                "event_id", F.lit(config.DESADV).alias("document_type"), "origin_number", "origin_date"
            )
        )
        links = matching.live_order_links(self.t.sent_messages, self.cfg)
        return self._keep(matching.document_orders(heads, links))

    @cached_property
    def matched_orders(self) -> DataFrame:
        return matching.match_orders(self.doc_orders)

    @cached_property
    def unmatched_documents(self) -> DataFrame:
        return matching.unmatched_documents(self.doc_orders)

    @cached_property
    def responses_routed(self) -> DataFrame:
        return matching.route_responses(self.ordrsp_headers, self.matched_orders)

    @cached_property
    def changed_events(self) -> DataFrame:
        """Order responses routed to 'changed', with their order."""
        return self._keep(
            self.responses_routed.filter(F.col("branch") == "changed")
            .select("event_id")
            .join(self.matched_orders.select("event_id", "order_id"), "event_id")
        )

    @cached_property
    def changed_lines_in(self) -> DataFrame:
        """Typed lines of changed responses with their event's order."""
        return self.ordrsp_lines.join(self.changed_events, "event_id", "inner")

    @cached_property
    def candidates(self) -> DataFrame:
        """Matched order line per response line; read by four later frames, so it is cut once."""
        return self._keep(matching.line_candidates(self.changed_lines_in, self.t.order_lines, self.t.settings))

    @cached_property
    def match_lines(self) -> DataFrame:
        return matching.match_lines(self.candidates)

    @cached_property
    def unmatched_lines(self) -> DataFrame:
        return matching.unmatched_lines(self.changed_lines_in, self.candidates)

    @cached_property
    def enriched(self) -> DataFrame:
        return matching.enrich_units(self.candidates, self.t.products, self.t.units)

    @cached_property
    def line_facts(self) -> DataFrame:
        return reconcile.with_line_facts(self.enriched, self.changed_lines_in.drop("order_id"))

    @cached_property
    def applied(self) -> DataFrame:
        """apply_line_status rows of every changed response."""
        return self._keep(reconcile.apply_line_status(self.line_facts))

    @cached_property
    def gate(self) -> DataFrame:
        return self._keep(
            reconcile.gate_messages(self.changed_events, self.changed_lines_in, self.unmatched_lines, self.applied)
        )

    @cached_property
    def status_matches(self) -> DataFrame:
        return matching.match_status_reports(self.status_items, self.t.sent_messages)

    # ------------------------------------------------------------ outcomes

    @cached_property
    def staged(self) -> DataFrame:
        """Each pending event with its outcome before sequencing."""
        ev = self.events
        d = self.doc_orders.select("event_id", "n_orders", "order_id", "link_doc_type")
        rr = self.responses_routed.select("event_id", F.col("branch").alias("resp_branch"))
        g = self.gate.select("event_id", F.col("code").alias("gate_code"))
        sm = self.status_matches.select("event_id", "found", F.col("doc_id").alias("report_doc_id"))
        j = ev.join(d, "event_id", "left").join(rr, "event_id", "left").join(g, "event_id", "left").join(sm, "event_id", "left")
        dt = F.col("document_type")
        branch = routing.document_branch()
        expected_root = (
            F.when(dt == config.STSMSG, F.lit(config.DOCUMENT_ROOTS[config.STSMSG]))
            .otherwise(F.lit(config.DOCUMENT_ROOTS[config.ORDRSP]))
        )
        is_head = dt.isin(config.ORDRSP, config.DESADV)
        ord_code = F.when(F.col("n_orders") == 0, F.lit("ORDER_NOT_FOUND")).otherwise(F.lit("AMBIGUOUS_ORDER"))
        outcome = (
            F.when(F.col("route") == "error", F.lit("UNKNOWN_EVENT_TYPE"))
            .when(F.col("route") == "acknowledge", F.lit("acknowledged"))
            .when(F.col("bad_event"), F.lit("BAD_EVENT"))
            .when(~F.col("format_ok"), F.lit("UNSUPPORTED_FORMAT"))
            .when(
                ~F.col("has_document"),
                F.when(F.col("has_body_response"), F.lit("BAD_PAYLOAD")).otherwise(F.lit("BODY_MISSING")),
            )
            .when(~F.col("well_formed"), F.lit("BAD_PAYLOAD"))
            .when(branch == "error", F.lit("UNKNOWN_DOCUMENT_TYPE"))
            .when(F.col("root") != expected_root, F.lit("BAD_PAYLOAD"))
            .when(is_head & (F.coalesce(F.col("n_orders"), F.lit(0)) != 1), ord_code)
            .when(dt == config.ORDRSP, F.coalesce(
                F.when(F.col("resp_branch") == "error", F.lit("UNKNOWN_RESPONSE_STATUS"))
                .when(F.col("resp_branch").isin("rejected", "accepted"), F.col("resp_branch"))
                .when(F.col("gate_code").isNotNull(), F.col("gate_code")),
                F.lit("changed"),
            ))
            .when(dt == config.DESADV, F.lit("despatched"))
            .when(F.coalesce(F.col("found"), F.lit(False)), F.lit("status_applied"))
            .otherwise(F.lit("status_ignored"))
        )
        doc_id = F.when(is_head, F.col("order_id")).when(dt == config.STSMSG, F.col("report_doc_id"))
        reached = (
            (is_head & (F.col("n_orders") == 1)) | ((dt == config.STSMSG) & F.coalesce(F.col("found"), F.lit(False)))
        )
        return self._keep(j.select(
            "event_id", "box_id", "event_ts", "document_type", "event_json", "link_doc_type",
            outcome.alias("staged_outcome"),
            doc_id.alias("doc_id"),
            reached.alias("matched"),
        ))

    @cached_property
    def sequence(self) -> DataFrame:
        """sequence_events over the events whose document was found.

        An event that failed before its document counts is not live: it looks for no link.
        """
        early = ("UNKNOWN_EVENT_TYPE", "acknowledged", "BAD_EVENT", "UNSUPPORTED_FORMAT")
        reached = self.staged.filter("matched").select(
            "event_id", "doc_id", "event_ts", (F.col("staged_outcome") == "changed").alias("candidate"),
            (~F.col("staged_outcome").isin(*early)).alias("live"),
        )
        return reconcile.sequence_events(reached)

    @cached_property
    def outcomes(self) -> DataFrame:
        """One outcome per pending event."""
        s = self.sequence.select("event_id", "earlier_change")
        j = self.staged.join(s, "event_id", "left")
        dt = F.col("document_type")
        later = F.coalesce(F.col("earlier_change"), F.lit(False))
        outcome = (
            F.when(later & dt.isin(config.ORDRSP, config.DESADV), F.lit("ORDER_NOT_FOUND"))
            .when(later & (dt == config.STSMSG), F.lit("status_ignored"))
            .otherwise(F.col("staged_outcome"))
        )
        out = j.select(
            "event_id", "box_id", "event_ts", outcome.alias("outcome"),
            F.col("document_type").alias("doc_type"), "doc_id",
            "event_json", "link_doc_type",
        ).withColumn("is_processed", F.col("outcome").isin(*config.SUCCESS_OUTCOMES))
        return self._keep(out)

    def outcome_table(self) -> DataFrame:
        return self.outcomes.select(*OUTCOME_COLUMNS)

    # ------------------------------------------------------------- effects

    @cached_property
    def applied_changes(self) -> DataFrame:
        """apply_line_status rows of events whose outcome is 'changed'."""
        ok = self.outcomes.filter(F.col("outcome") == "changed").select("event_id")
        return self.applied.join(ok, "event_id", "left_semi")

    @cached_property
    def order_lines_next(self) -> DataFrame:
        return effects.merge_lines(self.t.order_lines, self.applied_changes)

    @cached_property
    def purchase_orders_next(self) -> DataFrame:
        return effects.transition_orders(self.t.purchase_orders, self.outcomes, self.cfg)

    @cached_property
    def sent_messages_next(self) -> DataFrame:
        return effects.unlink_changed_orders(self.t.sent_messages, self.outcomes, self.cfg)

    @cached_property
    def receipts(self) -> DataFrame:
        return effects.create_receipts(self.outcomes, self.desadv_headers)

    @cached_property
    def receipt_lines(self) -> DataFrame:
        lines = documents.desadv_lines(self.events).join(effects.despatched_orders(self.outcomes).drop("box_id"), "event_id")
        return effects.create_receipt_lines(lines, matching.line_candidates(lines, self.t.order_lines, self.t.settings))

    @cached_property
    def notes(self) -> DataFrame:
        return effects.change_notes(
            self.applied_changes, self.outcomes, self.t.settings, matching.order_object_type(self.t.object_types, self.cfg)
        )

    @cached_property
    def status_log(self) -> DataFrame:
        return effects.doc_status_log(self.outcomes, self.desadv_headers, self.status_matches)

    @cached_property
    def delivery_reports(self) -> DataFrame:
        return effects.delivery_reports(self.outcomes)

    @cached_property
    def errors(self) -> DataFrame:
        details = self.outcomes.select(
            "event_id",
            F.when(
                F.col("outcome") == "UNKNOWN_DOCUMENT_TYPE",
                F.concat(F.lit("Unknown document type in event: "), F.col("event_json")),
            )
            .otherwise(F.concat(F.col("outcome"), F.lit(" for event "), F.col("event_id")))
            .alias("detail"),
        )
        return effects.error_log(self.outcomes, self.unmatched_lines, self.applied, details)

    @cached_property
    def inbox_next(self) -> DataFrame:
        return effects.mark_processed(self.attached, self.outcomes)

    # ------------------------------------------- changed rows, for upserts

    @cached_property
    def inbox_changes(self) -> DataFrame:
        """Inbox rows this run changed: newly processed, or given a new document."""
        done = self.outcomes.filter("is_processed").select("event_id")
        ids = done.unionByName(ingest.newly_attached_ids(self.t.inbox, self.bodies)).distinct()
        rows = self.t.inbox.join(ids, "event_id", "left_semi")
        return effects.mark_processed(ingest.attach_bodies(rows, self.bodies), self.outcomes)

    @cached_property
    def attached_changes(self) -> DataFrame:
        """Inbox rows that are given a new document."""
        rows = self.t.inbox.join(ingest.newly_attached_ids(self.t.inbox, self.bodies), "event_id", "left_semi")
        return ingest.attach_bodies(rows, self.bodies)

    @cached_property
    def order_lines_changes(self) -> DataFrame:
        """Order lines an applied change overwrote."""
        hit = self.applied_changes.select("line_id").distinct()
        return effects.merge_lines(self.t.order_lines.join(hit, "line_id", "left_semi"), self.applied_changes)

    @cached_property
    def purchase_orders_changes(self) -> DataFrame:
        """Orders whose status an event of the run set."""
        touched = (
            self.outcomes.filter(F.col("outcome").isin(*effects.STATUS_OUTCOMES) & F.col("doc_id").isNotNull())
            .select(F.col("doc_id").alias("order_id")).distinct()
        )
        return effects.transition_orders(self.t.purchase_orders.join(touched, "order_id", "left_semi"), self.outcomes, self.cfg)

    @cached_property
    def sent_messages_changes(self) -> DataFrame:
        """Order links the run cut."""
        changed = self.outcomes.filter(F.col("outcome") == "changed").select("doc_id").distinct()
        links = self.t.sent_messages.join(changed, "doc_id", "left_semi").select(self.t.sent_messages.columns)
        return effects.unlink_changed_orders(links, self.outcomes, self.cfg)
