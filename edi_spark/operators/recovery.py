"""Second ways to match documents and lines that the ordinary keys left without an order.

Responses name orders by number and date and lines by barcode. Suppliers mistype dates and
use a product's other barcode; the catalogue and the products on a document then tell what
was meant. These operators propose matches; applying them is left to the caller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edi_spark.functions.text import id_key
from edi_spark.functions.times import parse_local_date


def _key(name: str):
    """Comparison key of a text; null when it is blank, so that it equals nothing."""
    return F.nullif(id_key(F.col(name)), F.lit(""))


def lines_by_catalogue(unmatched: DataFrame, order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """The order line that each unmatched response line means, by its product's barcode in the catalogue.

    ``unmatched`` holds event_id, line_pos, order_id and gtin. ``resolved`` tells whether every
    unmatched line of the event has found one, so that the whole change can be applied.
    """
    catalogue = products.select("product_id", _key("gtin").alias("gtin_key")).filter(F.col("gtin_key").isNotNull())
    candidates = (
        order_lines.select("order_id", "line_id", "product_id", "line_no")
        .join(unmatched.select("order_id").distinct(), "order_id", "left_semi")
        .join(catalogue, "product_id")
        .groupBy("order_id", "gtin_key")
        .agg(F.max_by(F.struct("line_id", "product_id"), F.struct(F.col("line_no").isNotNull(), "line_no", "line_id")).alias("line"))
    )
    found = unmatched.withColumn("gtin_key", _key("gtin")).join(candidates, ["order_id", "gtin_key"], "left")
    resolved = found.groupBy("event_id").agg(F.bool_and(F.col("line").isNotNull()).alias("resolved"))
    return found.join(resolved, "event_id").select(
        "event_id", "line_pos", "order_id", "gtin", F.col("line.line_id").alias("line_id"),
        F.col("line.product_id").alias("product_id"), "resolved",
    )


def orders_by_products(documents: DataFrame, gtins: DataFrame, links: DataFrame, order_suppliers: DataFrame,
                       order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """The order that each unmatched document most likely answers, by number, supplier and products.

    ``documents`` holds event_id, code, origin_number, origin_date and sender, ``gtins`` the
    barcodes on them (event_id, gtin) and ``links`` the live order links. An ambiguous document
    keeps to its date. Of the orders left, the one that shares most barcodes wins, if it is alone.
    """
    asked = documents.select(
        "event_id", "code", _key("sender").alias("sender"), _key("origin_number").alias("number"), parse_local_date(F.col("origin_date")).alias("date")
    )
    named = links.select(_key("doc_name").alias("number"), F.to_date("doc_date").alias("link_date"), F.col("doc_id").alias("order_id"))
    suppliers = order_suppliers.select("order_id", _key("partner_gln").alias("supplier"))
    on_date = (F.col("code") != "AMBIGUOUS_ORDER") | (F.col("date") == F.col("link_date"))
    candidates = (
        asked.join(named, "number").filter(on_date).join(suppliers, "order_id", "left")
        .filter(F.coalesce(F.col("sender") == F.col("supplier"), F.lit(True))).select("event_id", "order_id").distinct()
    )
    wanted = gtins.select("event_id", _key("gtin").alias("gtin")).filter(F.col("gtin").isNotNull()).distinct()
    codes = (
        order_lines.join(candidates.select("order_id").distinct(), "order_id", "left_semi")
        .join(products.select("product_id", "gtin"), "product_id", "left")
        .select("order_id", F.explode(F.array(_key("identifier_code"), _key("gtin"))).alias("gtin"))
        .filter(F.col("gtin").isNotNull()).distinct()
    )
    shared = (
        candidates.join(wanted, "event_id").join(codes, ["order_id", "gtin"])
        .groupBy("event_id", "order_id").agg(F.count("*").alias("score"))
    )
    scored = (
        candidates.join(shared, ["event_id", "order_id"], "left")
        .join(wanted.select("event_id", F.lit(True).alias("has_gtins")).distinct(), "event_id", "left")
        .filter(F.col("score").isNotNull() | F.col("has_gtins").isNull())
        .groupBy("event_id", F.coalesce("score", F.lit(0)).alias("score")).agg(F.count("*").alias("n"), F.min("order_id").alias("order_id"))
        .groupBy("event_id").agg(F.sum("n").cast("int").alias("n_candidates"), F.max_by(F.struct("n", "order_id"), "score").alias("top"))
    )
    return asked.join(scored, "event_id", "left").select(
        "event_id", "code", F.coalesce("n_candidates", F.lit(0)).alias("n_candidates"),
        F.when(F.col("top.n") == 1, F.col("top.order_id")).alias("order_id"),
    )
