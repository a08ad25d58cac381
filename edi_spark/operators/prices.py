"""Supplier prices: what each supplier quoted over time, and who else can deliver what one cut."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from edi_spark.functions.text import strip_ws


def known(name: str):
    """A text without surrounding white space, null when nothing is left."""
    return F.nullif(strip_ws(F.col(name)), F.lit(""))


def supplier_price_history(headers: DataFrame, lines: DataFrame, event_ts: DataFrame) -> DataFrame:
    """Versions of each supplier's price per barcode, with the time each one held.

    ``event_ts`` holds event_id and event_ts. A response quotes the price of its last line with a
    readable one. Neighbouring quotes of one price form a version; a price that returns later
    starts a new one.
    """
    quotes = (
        lines.filter(F.col("net_price").isNotNull())
        .groupBy("event_id", known("gtin").alias("gtin")).agg(F.max_by("net_price", "line_pos").alias("net_price"))
        .filter(F.col("gtin").isNotNull())
        .join(headers.select("event_id", known("sender").alias("sender")).filter(F.col("sender").isNotNull()), "event_id")
        .join(event_ts.filter(F.col("event_ts").isNotNull()), "event_id")
    )
    in_time = Window.partitionBy("sender", "gtin").orderBy("event_ts", "event_id")
    starts = (~F.lag("net_price").over(in_time).eqNullSafe(F.col("net_price"))).cast("int")
    versions = (
        quotes.withColumn("starts", starts).withColumn("version", F.sum("starts").over(in_time).cast("int"))
        .groupBy("sender", "gtin", "version")
        .agg(F.first("net_price").alias("net_price"), F.min("event_ts").alias("valid_from"), F.count("*").alias("n_quotes"))
    )
    next_from = F.lead("valid_from").over(Window.partitionBy("sender", "gtin").orderBy("version"))
    return versions.select("sender", "gtin", "version", "net_price", "valid_from", next_from.alias("valid_to"), "n_quotes")


def missing_volumes(before: DataFrame, after: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Order lines whose volume a run cut, or whose order the supplier's last answer rejected.

    ``before`` are the order lines the run started with, ``after`` those it changed.
    """
    last = (
        outcomes.filter(F.col("outcome").isin("changed", "rejected", "accepted")).groupBy(F.col("doc_id").alias("order_id"))
        .agg(F.max_by("outcome", F.struct("event_ts", "event_id")).alias("answer"))
    )
    missing = F.when(F.col("answer") == "rejected", F.col("volume")).otherwise(F.col("volume") - F.coalesce("new_volume", "volume"))
    return (
        before.join(last, "order_id").join(after.select("line_id", F.col("volume").alias("new_volume")), "line_id", "left")
        .select("order_id", "line_id", "product_id", missing.cast("decimal(38,6)").alias("missing_volume"))
        .filter(F.col("missing_volume") > 0)
    )


def source_shortfalls(missing: DataFrame, order_suppliers: DataFrame, past_lines: DataFrame) -> DataFrame:
    """The cheapest other supplier of each missing line's product, by latest confirmed price.

    A product's two best offers are enough, since at most one of them is the order's own
    supplier, so a popular product never meets all its suppliers in a join.
    """
    offers = (
        past_lines.withColumn("partner_gln", known("partner_gln"))
        .filter("partner_gln is not null and confirmed_volume > 0 and confirmed_price > 0")
        .groupBy("product_id", "partner_gln")
        .agg(F.max_by(F.struct(F.col("confirmed_price").alias("price"), "order_date"), F.struct("order_date", "line_id")).alias("offer"))
    )
    # The later date comes first, so it counts as a negative number of microseconds.
    age = -F.unix_micros(F.col("offer.order_date").cast("timestamp"))
    ranked = offers.select("product_id", "partner_gln", F.struct(F.col("offer.price").alias("price"), age.alias("age"), "partner_gln").alias("offer"))
    best = ranked.groupBy("product_id").agg(F.min("offer").alias("best"), F.count("*").alias("n"))
    second = (
        ranked.join(best.select("product_id", "best"), "product_id").filter(F.col("offer") != F.col("best"))
        .groupBy("product_id").agg(F.min("offer").alias("second"))
    )
    own = order_suppliers.select("order_id", known("partner_gln").alias("own"))
    also = offers.select("product_id", F.col("partner_gln").alias("own"), F.lit(1).alias("offers_it"))
    other = F.when(F.col("best.partner_gln") == F.col("own"), F.col("second")).otherwise(F.col("best"))
    return (
        missing.join(own, "order_id", "left").join(best, "product_id", "left").join(second, "product_id", "left")
        .join(also, ["product_id", "own"], "left")
        .withColumn("other", other)
        .select(
            "order_id", "line_id", "product_id", "missing_volume",
            (F.coalesce("n", F.lit(0)) - F.coalesce("offers_it", F.lit(0))).cast("int").alias("n_suppliers"),
            F.col("other.partner_gln").alias("partner_gln"), F.col("other.price").alias("price"),
        )
    )
