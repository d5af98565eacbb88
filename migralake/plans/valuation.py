"""Stock and issues valued at moving weighted average cost.

Every receipt turns the average cost x of a warehouse and material into
``scale * x + shift``, and two such steps in a row are again one. So each day's lines
are combined on their own, and only the days of a material follow one another. A
material that makes up most of the stock is valued by as many tasks as it has days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.session import stored
from ..sources.tables import SourceTables
from .stock import INBOUND, stock_moves

AMOUNT = "decimal(38,4)"
KEY = ["destino", "codreduz"]
DAY = [*KEY, "datae"]


def _combine(batches):
    """Replace each row's step by all steps from the last row marked ``starts`` up to it."""
    import pyarrow as pa

    scale, shift = 1.0, 0.0
    for batch in batches:
        columns = {name: batch.column(name) for name in batch.schema.names}
        scales, shifts = [], []
        for starts, a, c in zip(*(columns[n].to_pylist() for n in ("starts", "scale", "shift"))):
            scale, shift = (a, c) if starts else (a * scale, a * shift + c)
            scales.append(scale)
            shifts.append(shift)
        columns |= {"scale": pa.array(scales, pa.float64()), "shift": pa.array(shifts, pa.float64())}
        yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))


def combined_steps(rows: DataFrame, group: list[str], order: list[str]) -> DataFrame:
    """``rows`` with ``scale`` and ``shift`` combined from the start of their ``group``, in ``order`` (NULL first).

    The rows stream through the workers, which keep two numbers between batches.
    """
    keys = [F.col(c).asc_nulls_first() for c in [*group, *order]]
    first = F.row_number().over(Window.partitionBy(*group).orderBy(*keys[len(group):])) == 1
    ready = rows.repartition(*group).withColumn("starts", first).sortWithinPartitions(*keys)
    return ready.mapInArrow(_combine, ready.schema)


def _on_key(left: DataFrame, right: DataFrame, key: list[str]) -> DataFrame:
    """Inner join on ``key``, whose parts may be NULL on both sides."""
    renamed = right.select(*[F.col(c).alias(f"of_{c}") if c in key else F.col(c) for c in right.columns])
    same = F.lit(True)
    for c in key:
        same = same & F.col(c).eqNullSafe(F.col(f"of_{c}"))
    return left.join(renamed, same).drop(*[f"of_{c}" for c in key])


def average_cost(src: SourceTables) -> DataFrame:
    """Balance, average cost and value issued after every stock line.

    Lines act per warehouse and material (NULL is a value of its own in both) by date,
    document and item; lines without a date come first. A receipt with a price moves
    the average; while nothing is in stock it sets it. The average is never rounded.
    """
    inbound = F.coalesce(F.col("tipo_req").isin(*INBOUND), F.lit(False))
    priced = inbound & F.coalesce((F.col("quan1") > 0) & F.col("vaun1").isNotNull(), F.lit(False))
    change = F.when(inbound, F.coalesce("quan1", F.lit(0))).otherwise(-F.coalesce("quan2", F.lit(0)))
    lines = stock_moves(src).select("id_requi", "item", *DAY, "quan1", "vaun1", inbound.alias("inbound"), F.when(~inbound, F.col("quan2")).alias("issued"),
                                    change.cast(AMOUNT).alias("change"), priced.cast("long").alias("priced"))

    def before(rows: DataFrame, group: list[str], order: list[str], names: dict[str, str]) -> DataFrame:
        so_far = Window.partitionBy(*group).orderBy(*[F.col(c).asc_nulls_first() for c in order]).rowsBetween(Window.unboundedPreceding, -1)
        return rows.select("*", *[F.coalesce(F.sum(c).over(so_far), F.lit(0)).alias(n) for c, n in names.items()])

    days = lines.groupBy(*DAY).agg(F.sum("change").cast(AMOUNT).alias("change"), F.sum("priced").alias("priced"))
    opening = before(days, KEY, ["datae"], {"change": "opening", "priced": "priced_before"}).drop("change", "priced")
    steps = _on_key(before(lines, DAY, ["id_requi", "item"], {"change": "moved", "priced": "priced_today"}), opening, DAY)
    held = (F.col("opening") + F.col("moved")).cast(AMOUNT)
    n_priced = F.col("priced_before") + F.col("priced_today")
    keeps = F.when((held > 0) & (n_priced > 0), held.cast("double") / (held + F.col("quan1")).cast("double")).otherwise(F.lit(0.0))
    receipt = F.col("priced") == 1
    steps = steps.select(
        "id_requi", "item", *DAY, "inbound", "issued", (held + F.col("change")).cast(AMOUNT).alias("balance"), (n_priced + F.col("priced") > 0).alias("known"),
        F.when(receipt, keeps).otherwise(F.lit(1.0)).alias("scale"),
        F.when(receipt, (F.lit(1.0) - keeps) * F.col("vaun1").cast("double")).otherwise(F.lit(0.0)).alias("shift"))
    within_day = stored(combined_steps(steps, DAY, ["id_requi", "item"]).drop("starts"), "stock-steps")

    ends = within_day.groupBy(*DAY).agg(F.max_by(F.struct("scale", "shift"), F.struct("id_requi", "item")).alias("step")).select(*DAY, "step.*")
    by_date = Window.partitionBy(*KEY).orderBy(F.col("datae").asc_nulls_first())
    starts = combined_steps(ends, KEY, ["datae"]).select(*DAY, F.coalesce(F.lag("shift").over(by_date), F.lit(0.0)).alias("cost_before"))
    average = F.when(F.col("known"), F.col("scale") * F.col("cost_before") + F.col("shift"))
    return _on_key(within_day, starts, DAY).withColumn("average_cost", average).select(
        "id_requi", "item", "balance", "average_cost", (F.col("issued").cast("double") * F.col("average_cost")).alias("issue_value"))


def run_stock_average_cost(spark: SparkSession, source_dir: str) -> DataFrame:
    return average_cost(SourceTables(spark, source_dir))
