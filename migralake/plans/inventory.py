"""Inventory of fixed assets at each year's end."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import SourceTables
from .assets import MONEY, asset_disposals, asset_register, value_events

BEFORE_ALL_YEARS = 0


def _moves(src: SourceTables) -> DataFrame:
    """Dated transfers per asset, with where and under which account the asset was before and after."""
    header = src.transferenciabem.where("transferenciabemdata is not null").select(
        "transferenciabemid", F.col("transferenciabemdata").alias("day"), F.col("transferenciabemunidorcid").alias("unit"),
        F.col("transferenciabemdestinoid").alias("place"), F.col("transferenciabemctactbid").alias("account"))
    return src.transferenciabemitem.join(header, "transferenciabemid").select(
        F.col("transfbemitemincorporacaoid").alias("codigo_pat"), F.struct("day", "transferenciabemid").alias("at"), F.year("day").alias("ano"),
        "unit", "place", "account", F.col("transferbemitemanterundorcid").alias("old_unit"),
        F.col("transferbemitemanterdestinoid").alias("old_place"), F.col("transferbemitemantercontacontabilid").alias("old_account"))


def yearly_inventory(src: SourceTables) -> DataFrame:
    """Where each asset was on 31 December of each year, under which account and at what value.

    The years are those in which assets were acquired. Events and transfers are first
    reduced to one row per asset and year, so the running value and the latest place
    and account pass over one row per year, however many events an asset has. An asset
    without a transfer by then is where its first transfer found it.
    """
    register = asset_register(src).select("codigo_pat", "empresa", F.year("dtaq_pat").alias("since"))
    # At most one number per calendar year, whatever the size of the register.
    years = sorted(r.since for r in register.where("since is not null").select("since").distinct().collect())
    moves = _moves(src)
    moved, old_pair = F.expr("unit is not null or place is not null"), F.expr("old_unit is not null and old_place is not null")
    found = moves.groupBy("codigo_pat").agg(
        F.min_by(F.struct("old_unit", "old_place"), F.when(old_pair, F.col("at"))).alias("pair"),
        F.min_by("old_account", F.when(F.col("old_account").isNotNull(), F.col("at"))).alias("old_account"))
    changes = moves.groupBy("codigo_pat", "ano").agg(
        F.max_by(F.struct("unit", "place"), F.when(moved, F.col("at"))).alias("now"),
        F.max_by("account", F.when(F.col("account").isNotNull(), F.col("at"))).alias("account"))
    values = value_events(src).where("kind <> 'disposed'").groupBy(
        F.col("codigo_pat_mov").alias("codigo_pat"), F.coalesce(F.year("data_mov"), F.lit(BEFORE_ALL_YEARS)).alias("ano")).agg(F.sum("valor_mov").cast(MONEY).alias("change"))
    gone = asset_disposals(src).groupBy(F.col("codigo_pat_mov").alias("codigo_pat")).agg(F.min(F.year("data_mov")).alias("gone"))
    held = (register.join(gone, "codigo_pat", "left").withColumn("ano", F.explode(F.lit(years).cast("array<int>")))
            .where("(since is null or since <= ano) and (gone is null or gone > ano)").select("codigo_pat", "ano", F.lit(True).alias("held")))

    timeline = held.unionByName(changes, allowMissingColumns=True).unionByName(values, allowMissingColumns=True)
    per_year = timeline.groupBy("codigo_pat", "ano").agg(*[F.max(c).alias(c) for c in ("held", "now", "account", "change")])
    so_far = Window.partitionBy("codigo_pat").orderBy("ano").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    state = per_year.select("codigo_pat", "ano", "held", F.last("now", True).over(so_far).alias("now"), F.last("account", True).over(so_far).alias("account"),
                            F.sum("change").over(so_far).alias("valor")).where("held")
    own = src.incorporacao.select(F.col("incorporacaoid").alias("codigo_pat"), F.col("incorpgestoraid").alias("empresa"), F.col("incorpundorcid").alias("unit"),
                                  F.col("incorporacaodestinoid").alias("place"), F.col("incorpcontacontabilid").alias("own_account"))
    where = F.coalesce("now", F.struct(F.col("pair.old_unit").alias("unit"), F.col("pair.old_place").alias("place")))
    where = F.when(F.col("now").isNull() & F.col("pair").isNull(), F.struct("unit", "place")).otherwise(where)
    return (state.join(own, "codigo_pat").join(found, "codigo_pat", "left").withColumn("at", where)
            .select("ano", "codigo_pat", "empresa", F.col("at.unit").alias("unit"), F.col("at.place").alias("place"),
                    F.coalesce("account", "old_account", "own_account").alias("account"), F.coalesce("valor", F.lit(0)).cast(MONEY).alias("valor")))


def run_asset_yearly_inventory(spark: SparkSession, source_dir: str) -> DataFrame:
    return yearly_inventory(SourceTables(spark, source_dir))
