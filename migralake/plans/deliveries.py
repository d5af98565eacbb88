"""Goods received against purchase orders: what each order line got, and what is still owed.

A delivery fills the open order lines of its tenant, supplier and material, oldest
first. Played out one by one, that is a loop over all deliveries of a supplier. Running
totals give the same result: lines lie end to end on a scale of ordered quantity, and
what has been taken by a day is the delivered total less what found no open line. That
loss is the most by which deliveries ever ran ahead of orders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import SourceTables
from .orders import ordered_materials
from .stock import stock_moves

AMOUNT = "decimal(38,4)"
KEY = ["empresa", "codif", "codreduz"]


def _positive(quantity: str) -> Column:
    return F.greatest(F.coalesce(F.col(quantity), F.lit(0)), F.lit(0)).cast(AMOUNT)


def _order_lines(src: SourceTables) -> DataFrame:
    orders = src.records("documento", "autorizacaofornecimento").select(
        "registroid", F.col("autforugid").alias("empresa"), F.col("autforfornecedorid").alias("codif"), F.col("autfordataemissao").alias("day"))
    return ordered_materials(src).join(orders, "registroid").select(
        F.col("registroid").alias("id_cadped"), F.col("registroitem").alias("item"), *KEY, "day", _positive("autforitemqtdeaut").alias("qtd"))


def _filled_by_day(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Per key and order day: where its lines start on the scale, and the deliveries that reached them.

    ``fills`` lists (quantity taken up to and including the day, day), first delivery
    first. Orders and deliveries are summed up per day beforehand, so no window or
    array here holds more than one entry per calendar day.
    """
    moves = lines.select(*KEY, "day", F.col("qtd").alias("ordered"), F.lit(0).cast(AMOUNT).alias("delivered")).union(
        deliveries.select(*KEY, "day", F.lit(0).cast(AMOUNT), F.col("qtd")))
    days = moves.groupBy(*KEY, "day").agg(F.sum("ordered").cast(AMOUNT).alias("ordered"), F.sum("delivered").cast(AMOUNT).alias("delivered"))
    in_order = Window.partitionBy(*KEY).orderBy(F.col("day").asc_nulls_first())
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    scale = (days.withColumn("upto", F.sum("ordered").over(so_far)).withColumn("arrived", F.sum("delivered").over(so_far))
             .withColumn("lost", F.greatest(F.max(F.col("arrived") - F.col("upto")).over(so_far), F.lit(0)))
             .withColumn("taken", (F.col("arrived") - F.col("lost")).cast(AMOUNT))
             .withColumn("taken_before", F.coalesce(F.lag("taken").over(in_order), F.lit(0)).cast(AMOUNT)))
    ordered = scale.where("ordered > 0").select(*KEY, "day", (F.col("upto") - F.col("ordered")).cast(AMOUNT).alias("start"), F.col("upto").alias("end"))
    fills = scale.where("taken > taken_before").select(*KEY, F.col("day").alias("fill_day"), "taken", "taken_before")
    met = ordered.join(fills, KEY).where("taken > start and taken_before < end")
    return met.groupBy(*KEY, "day", "start").agg(F.sort_array(F.collect_list(F.struct("taken", "fill_day"))).alias("fills"))


def order_deliveries(src: SourceTables) -> DataFrame:
    """Received and open quantity per order line, with the days of its first and its completing delivery.

    Lines without a tenant, supplier or material receive nothing. NULL and negative
    quantities count as 0, an order without a date is the oldest, and a delivery
    without a date is left out.
    """
    lines = _order_lines(src)
    known = " and ".join(f"{c} is not null" for c in KEY)
    deliveries = stock_moves(src).where("tipo_req = 'E' and datae is not null").select(
        F.col("owner").alias("empresa"), "codif", "codreduz", F.col("datae").alias("day"), _positive("quan1").alias("qtd")).where(known)
    days = _filled_by_day(lines.where(known), deliveries).select(*[F.col(c).alias(f"of_{c}") for c in [*KEY, "day"]], "start", "fills")
    same_day = F.col("day").eqNullSafe(F.col("of_day"))
    for c in KEY:
        same_day = same_day & (F.col(c) == F.col(f"of_{c}"))
    within_day = Window.partitionBy(*KEY, "day").orderBy("id_cadped", "item").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = (lines.where(known).withColumn("end", F.sum("qtd").over(within_day)).join(days, same_day, "left")
              .withColumn("end", F.col("start") + F.col("end")).withColumn("begin", F.col("end") - F.col("qtd")))
    taken = F.greatest(F.least(F.element_at("fills", -1)["taken"] - F.col("begin"), F.col("qtd")), F.lit(0))
    taken = F.when(F.col("fills").isNotNull(), taken)
    day_of = lambda reached: F.when(F.col("qtd") > 0, F.get(F.filter("fills", reached), F.lit(0))["fill_day"])
    filled = placed.select("id_cadped", "item", "codreduz", "qtd", F.coalesce(taken, F.lit(0)).cast(AMOUNT).alias("received"),
                           day_of(lambda f: f["taken"] > F.col("begin")).alias("first_delivery"), day_of(lambda f: f["taken"] >= F.col("end")).alias("completed"))
    # Lines without a full key stay out of the windows, where they would form one group.
    others = lines.where(f"not ({known})").select("id_cadped", "item", "codreduz", "qtd", F.lit(0).cast(AMOUNT).alias("received"))
    return filled.unionByName(others, allowMissingColumns=True).select(
        "id_cadped", "item", "codreduz", "received", (F.col("qtd") - F.col("received")).cast(AMOUNT).alias("open"), "first_delivery", "completed")


def run_order_deliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    return order_deliveries(SourceTables(spark, source_dir))
