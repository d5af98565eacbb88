"""Awards, allocations, price registries, amendments and award analytics.

Every bid of a concluded tender becomes an award (no lowest-price winner is chosen).
Award quantities are recovered from total and unit price; amended columns start at
the awarded values and contract amendments then add their deltas.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.amounts import rounded_ratio, safe_ratio
from ..operators.merge import merge_accumulate
from ..sources.tables import SourceTables
from ..sources.targets import TargetStore
from .catalog import catalog_crosswalk
from .requests import distinct_lines
from .tenders import bid_rounds, item_status, latest_tender, tender_item_details, tenders

AWARD_COLUMNS = ["numlic", "item", "codif", "cadpro", "codreduz", "codccusto", "quan1", "vaun1", "vato1",
                 "qtdadt", "vaunadt", "vatoadt", "qtdped", "vatoped", "subem", "status"]
AMOUNT = "decimal(18,4)"


def awards(src: SourceTables) -> DataFrame:
    """Awarded lines of concluded tenders with balances initialised."""
    def build():
        bids = bid_rounds(src)
        closed = item_status(src).select("numlic", "item")
        details = tender_item_details(src).select("numlic", "item", "codreduz", "codccusto")
        codes = catalog_crosswalk(src)
        base = (bids.join(closed, ["numlic", "item"], "left_semi")
                .join(details, ["numlic", "item"], "inner")
                .join(codes, "codreduz", "left"))
        vaun = F.col("vaun")
        priced = vaun.isNotNull() & (vaun != 0)
        quan1 = F.when(priced, safe_ratio(F.col("vato"), vaun, 2)).otherwise(F.lit(0))
        with_q = base.withColumn("quan1", quan1.cast(AMOUNT))
        vato1 = F.when(priced, F.round(F.col("quan1") * vaun, 4)).otherwise(F.lit(0)).cast(AMOUNT)
        out = with_q.select(
            "numlic", "item", "codif", F.coalesce(F.col("cadpro"), F.lit("")).alias("cadpro"),
            "codreduz", "codccusto", "quan1", vaun.cast(AMOUNT).alias("vaun1"), vato1.alias("vato1"))
        return out.select(
            *out.columns,
            F.col("quan1").alias("qtdadt"), F.col("vaun1").alias("vaunadt"), F.col("vato1").alias("vatoadt"),
            F.lit(0).cast(AMOUNT).alias("qtdped"), F.lit(0).cast(AMOUNT).alias("vatoped"),
            F.lit(1).alias("subem"), F.lit("F").alias("status"))
    return src.derived("awards", build)


def _released(src: SourceTables, flag: str) -> DataFrame:
    return tenders(src).where(F.col(flag) == "S").select("numlic").distinct()


def allocations_from(awarded: DataFrame, released: DataFrame) -> DataFrame:
    """Awarded and amended totals per tender, item and cost centre for released tenders."""
    return (awarded.join(released, "numlic", "left_semi")
            .groupBy("numlic", "item", "codccusto")
            .agg(F.sum("quan1").cast("decimal(38,4)").alias("qtd"),
                 F.sum("vato1").cast("decimal(38,4)").alias("vato"),
                 F.sum("qtdadt").cast("decimal(38,4)").alias("qtdadt"),
                 F.sum("vatoadt").cast("decimal(38,4)").alias("vatoadt")))


def award_allocations(src: SourceTables) -> DataFrame:
    return allocations_from(awards(src), _released(src, "liberacompra"))


def price_registry(src: SourceTables) -> tuple[DataFrame, DataFrame]:
    """(header, lines) of price registries, at unamended award values.

    The expiry is the approval date plus twelve months; the source never carries an
    approval date, so it is NULL until an agreement sets one.
    """
    registries = _released(src, "registropreco")
    approval = F.lit(None).cast("date")
    lines = (awards(src).join(registries, "numlic", "left_semi")
             .select("numlic", "item", "codif", "cadpro", F.col("quan1").alias("quan"),
                     F.col("vaun1").alias("vaun"), F.col("vato1").alias("vato"),
                     F.lit(0).alias("revisao"), F.lit("S").alias("ultima"),
                     F.add_months(approval, 12).alias("dtval")))
    header = registries.select("numlic", F.lit(0).alias("revisao"), F.lit("S").alias("ultima"),
                               F.add_months(approval, 12).alias("dtval"))
    return header, lines


def amendment_deltas(src: SourceTables) -> DataFrame:
    """Summed quantity and value deltas of contract amendments per tender and material."""
    lines = distinct_lines(src).where(
        F.col("itemcompraaditivoid").isNotNull() & F.col("itemcompramaterialid").isNotNull())
    p = (src.pedidocompra.where(F.col("pedidocompraforprocessoid").isNotNull())
         .select("pedidocompraid", "pedidocompraversao", "pedidocompraforprocessoid"))
    joined = lines.join(p, (lines["itemcomprapedidoid"] == p["pedidocompraid"])
                        & (lines["itemcomprapedidoversao"] == p["pedidocompraversao"]), "inner")
    dq = F.coalesce(F.col("itemcompraaditivoqtde"), F.lit(0))
    dv = dq * F.coalesce(F.col("itemcompraaditivovalorunitario"), F.lit(0))
    return joined.select(F.col("pedidocompraforprocessoid").alias("numlic"),
                         F.col("itemcompramaterialid").alias("codreduz"),
                         dq.alias("dq"), dv.alias("dv"))


def amended_awards(src: SourceTables) -> DataFrame:
    """Awards with amended quantity, value and price after all amendments."""
    def build():
        base = awards(src)
        deltas = amendment_deltas(src)
        amended = merge_accumulate(base, deltas, ["numlic", "codreduz"],
                                   {"__q": ("quan1", "dq"), "__v": ("vato1", "dv")}, matched="__amended")
        hit = F.col("__amended")
        q = F.col("__q").cast("decimal(38,4)")
        v = F.col("__v").cast("decimal(38,4)")
        price = rounded_ratio(v, q, 4)
        return amended.select(
            *[c for c in base.columns if c not in ("qtdadt", "vaunadt", "vatoadt")],
            F.when(hit, q).otherwise(F.col("qtdadt")).cast("decimal(38,4)").alias("qtdadt"),
            F.when(hit, price).otherwise(F.col("vaunadt")).cast("decimal(38,4)").alias("vaunadt"),
            F.when(hit, v).otherwise(F.col("vatoadt")).cast("decimal(38,4)").alias("vatoadt"))
    return src.derived("amended_awards", build)


def amendments(src: SourceTables) -> DataFrame:
    return amended_awards(src).select("numlic", "item", "codif", "qtdadt", "vaunadt", "vatoadt")


def amended_allocations(src: SourceTables) -> DataFrame:
    """Allocations recomputed from the amended awards (the same deltas, summed)."""
    return allocations_from(amended_awards(src), _released(src, "liberacompra"))


def supplier_award_totals(src: SourceTables) -> DataFrame:
    """Awarded and amended value and line count per tenant, tender year and supplier."""
    t = latest_tender(src).select("numlic", "ugid", "anomod")
    people = src.pessoa.select(F.col("pessoaid").alias("codif"), F.col("pessoanome").alias("nome"))
    totals = (amended_awards(src).join(t, "numlic", "left")
              .groupBy("ugid", "anomod", "codif")
              .agg(F.count(F.lit(1)).alias("n_awards"),
                   F.sum("vato1").cast("decimal(38,4)").alias("vato"),
                   F.sum("vatoadt").cast("decimal(38,4)").alias("vatoadt")))
    return totals.join(people, "codif", "left").select("ugid", "anomod", "codif", "nome", "n_awards",
                                                      "vato", "vatoadt")


def award_vs_estimate(src: SourceTables) -> DataFrame:
    """Awarded total of each tender against its estimated value."""
    awarded = awards(src).groupBy("numlic").agg(F.sum("vato1").cast("decimal(38,4)").alias("awarded"))
    est = latest_tender(src).select("numlic", F.col("valorestimado").cast(AMOUNT).alias("estimated"))
    e = F.col("estimated")
    return (awarded.join(est, "numlic", "left")
            .select("numlic", "awarded", "estimated",
                    F.when(e.isNull() | (e == 0), F.lit(None).cast("double"))
                     .otherwise(F.col("awarded").cast("double") / e.cast("double")).alias("ratio")))


def request_to_tender_lag(src: SourceTables) -> DataFrame:
    """Days from the first purchase request to the tender date, per tender."""
    p = (src.pedidocompra.where(F.col("pedidocompraforprocessoid").isNotNull())
         .select(F.col("pedidocompraforprocessoid").alias("numlic"), "pedidocompraid", "pedidocompradata"))
    per_tender = p.groupBy("numlic").agg(F.countDistinct("pedidocompraid").alias("n_requests"),
                                         F.min("pedidocompradata").alias("first_request"))
    t = latest_tender(src).select("numlic", F.col("dtpub").alias("tender_date"))
    return (per_tender.join(t, "numlic", "inner")
            .select("numlic", "n_requests", "first_request", "tender_date",
                    F.datediff(F.col("tender_date"), F.col("first_request")).cast("int").alias("lag_days")))


def tender_modality_summary(src: SourceTables) -> DataFrame:
    """Count and estimated value of tenders per tenant, year, modality and status class."""
    t = latest_tender(src)
    return (t.groupBy("ugid", "anomod", "modalidade", "comp")
            .agg(F.count(F.lit(1)).alias("n_tenders"),
                 F.coalesce(F.sum("valorestimado"), F.lit(0)).cast("decimal(38,4)").alias("estimated")))


# ---------------------------------------------------------------- loads and queries

def load_price_registry(store: TargetStore, src: SourceTables) -> DataFrame:
    """Write the registry's header and lines; their history starts as a copy of the written lines."""
    header, lines = price_registry(src)
    store.replace("price_registry_headers", header)
    written = store.replace("price_registry_lines", lines)
    store.replace("price_registry_history", written)
    return written


def load_awards(store: TargetStore, src: SourceTables) -> DataFrame:
    """Write the awards, then what is derived from them: price registry and allocations."""
    written = src.pin("awards", store.replace("awards", awards(src).select(*AWARD_COLUMNS)))
    load_price_registry(store, src)
    store.replace("award_allocations", award_allocations(src))
    return written


def run_awards(spark: SparkSession, source_dir: str) -> DataFrame:
    return TargetStore.for_source(spark, source_dir).replace("awards", awards(SourceTables(spark, source_dir)).select(*AWARD_COLUMNS))


def run_award_allocations(spark: SparkSession, source_dir: str) -> DataFrame:
    return award_allocations(SourceTables(spark, source_dir))


def run_price_registry(spark: SparkSession, source_dir: str) -> DataFrame:
    src, store = SourceTables(spark, source_dir), TargetStore.for_source(spark, source_dir)
    src.pin("awards", store.replace("awards", awards(src).select(*AWARD_COLUMNS)))
    return load_price_registry(store, src)


def run_amendments(spark: SparkSession, source_dir: str) -> DataFrame:
    src, store = SourceTables(spark, source_dir), TargetStore.for_source(spark, source_dir)
    src.pin("awards", store.replace("awards", awards(src).select(*AWARD_COLUMNS)))
    amended = src.pin("amended_awards", store.replace("amended_awards", amended_awards(src).select(*AWARD_COLUMNS)))
    store.replace("award_allocations", amended_allocations(src))
    return amended.select("numlic", "item", "codif", "qtdadt", "vaunadt", "vatoadt")


def run_supplier_award_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return supplier_award_totals(SourceTables(spark, source_dir))


def run_award_vs_estimate(spark: SparkSession, source_dir: str) -> DataFrame:
    return award_vs_estimate(SourceTables(spark, source_dir))


def run_request_to_tender_lag(spark: SparkSession, source_dir: str) -> DataFrame:
    return request_to_tender_lag(SourceTables(spark, source_dir))


def run_tender_modality_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return tender_modality_summary(SourceTables(spark, source_dir))
