"""Audit of awarded prices against what the market quoted before the tender."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.session import stored
from ..sources.tables import SourceTables
from .awards import awards
from .quotations import priced_offers
from .tenders import latest_tender

REFERENCE_DAYS = 365
# Prices whose logarithms share this fraction are counted together at first (steps of 2 %).
STEPS = 50


def _in_reach(windows: DataFrame, prices: DataFrame, on: list[str]) -> DataFrame:
    """Prices quoted in the year before each window's date.

    Days are cut into blocks of a year. A window touches two of them at most, so the
    join meets only prices near the window, not all that a material ever had.
    """
    block = F.explode(F.sequence(F.floor((F.col("until") - REFERENCE_DAYS) / REFERENCE_DAYS), F.floor((F.col("until") - 1) / REFERENCE_DAYS)))
    return (windows.withColumn("block", block).join(prices.withColumn("block", F.floor(F.col("day") / REFERENCE_DAYS)), ["block", *on])
            .where(F.col("day").between(F.col("until") - REFERENCE_DAYS, F.col("until") - 1)))


def median_before(windows: DataFrame, prices: DataFrame) -> DataFrame:
    """Exact median of the prices in the year before each date, and their number.

    ``windows`` holds distinct (``codreduz``, ``until``), ``prices`` holds ``codreduz``,
    ``day``, ``price`` (above 0) and ``n``, how often it was quoted; days are numbers.
    Prices are first counted in steps of 2 %. The counts tell which step holds the
    middle, and only its prices are then looked at one by one. So no task ever sorts
    all prices of a material that makes up much of the table.
    """
    key = ["codreduz", "until"]
    prices = prices.withColumn("step", F.floor(F.ln(F.col("price").cast("double")) * STEPS))
    steps = prices.groupBy("codreduz", "day", "step").agg(F.sum("n").alias("n"))
    counts = _in_reach(windows, steps, ["codreduz"]).groupBy(*key, "step").agg(F.sum("n").alias("n"))
    rising = Window.partitionBy(*key).orderBy("step").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counts = (counts.withColumn("upto", F.sum("n").over(rising)).withColumn("n_prices", F.sum("n").over(Window.partitionBy(*key)))
              .withColumn("low", F.expr("(n_prices + 1) div 2")).withColumn("high", F.expr("n_prices div 2 + 1")))
    holds_middle = F.expr("upto >= low and upto - n < high")
    middle = counts.where(holds_middle).select(*key, "step", "n_prices", "low", "high", (F.col("upto") - F.col("n")).alias("below"))
    near = _in_reach(middle, prices, ["codreduz", "step"]).groupBy(*middle.columns, "price").agg(F.sum("n").alias("n"))
    rising = Window.partitionBy(*key, "step").orderBy("price").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = near.withColumn("upto", F.col("below") + F.sum("n").over(rising)).where(holds_middle)
    return found.groupBy(*key).agg(F.max("n_prices").alias("n_prices"),
                                   ((F.min("price").cast("double") + F.max("price").cast("double")) / 2).alias("median_price"))


def price_reference_audit(src: SourceTables) -> DataFrame:
    """Each awarded price beside the median price quoted for its material in the year before the tender."""
    dates = latest_tender(src).select("numlic", F.col("dtpub").alias("tender_date"))
    awarded = stored(awards(src).select("numlic", "item", "codif", "codreduz", "vaun1").join(dates, "numlic", "left")
                     .withColumn("until", F.unix_date("tender_date")), "awarded-prices")
    requests = src.pedidocompra.where("pedidocompradata is not null").select(
        F.col("pedidocompraid").alias("itemcomprapedidoid"), F.col("pedidocompraversao").alias("itemcomprapedidoversao"), F.unix_date("pedidocompradata").alias("day"))
    prices = (priced_offers(src, with_request=False).where("itemcompracotacaovalorunitario > 0").join(requests, ["itemcomprapedidoid", "itemcomprapedidoversao"])
              .groupBy(F.col("itemcompramaterialid").alias("codreduz"), "day", F.col("itemcompracotacaovalorunitario").alias("price")).agg(F.count(F.lit(1)).alias("n")))
    windows = awarded.where("codreduz is not null and until is not null").select("codreduz", "until").distinct()
    return awarded.join(median_before(windows, prices), ["codreduz", "until"], "left").select(
        "numlic", "item", "codif", "codreduz", "vaun1", "tender_date", F.coalesce("n_prices", F.lit(0)).alias("n_prices"), "median_price",
        (F.col("vaun1").cast("double") / F.col("median_price")).alias("ratio"))


def run_price_reference_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return price_reference_audit(SourceTables(spark, source_dir))
