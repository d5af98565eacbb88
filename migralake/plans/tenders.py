"""Tenders: headers, counters, items, lots, proposals, sessions, item status and bids.

A tender (``formalizacaoprocesso``, one row per version) groups request lines whose
suppliers sent proposals (``itemcompraproposta``). Tender items come from those
proposals, linked to the demand lines of the tender's requests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.codes import MODALITY_BY_ID, MODALITY_NUMBER, TENDER_STATUS_CLASS, recode
from ..functions.text import pad_number, year_suffix, yes_no
from ..operators.merge import merge_insert_missing, merge_update
from ..operators.quarantine import keep_unique
from ..sources.session import stored
from ..sources.tables import SourceTables
from ..sources.targets import TargetStore
from .quotations import demand_lines, quote_headers
from .requests import repeated_lines

TENDER_COLUMNS = ["numlic", "versao", "ugid", "modalidade", "codmod", "comp", "liberacompra", "numpro",
                  "proclic", "anomod", "obra", "registropreco", "dtpub", "dtenc"]


def tenders(src: SourceTables) -> DataFrame:
    """One tender header per tender version, with modality, status class and process number."""
    def build():
        f = src.formalizacaoprocesso
        modality = recode("forprocessomodalidadeid", MODALITY_BY_ID)
        comp = recode("forprocessosituacao", TENDER_STATUS_CLASS, 0)
        number = F.when(F.col("forprocessonumero").isNotNull(), pad_number("forprocessonumero", 6)) \
            .otherwise(pad_number("forprocessoid", 5))
        return f.select(
            F.col("forprocessoid").alias("numlic"),
            F.col("forprocessoversao").alias("versao"),
            F.col("forprocessougid").alias("ugid"),
            modality.alias("modalidade"),
            recode(modality, MODALITY_NUMBER).cast("int").alias("codmod"),
            comp.cast("int").alias("comp"),
            yes_no(comp == 3).alias("liberacompra"),
            F.col("forprocessonumero").alias("numpro"),
            F.concat(number, F.lit("/"), year_suffix("forprocessoano")).alias("proclic"),
            F.col("forprocessoano").alias("anomod"),
            yes_no(F.col("forprocessoobraid").isNotNull()).alias("obra"),
            yes_no(F.col("forprocessoregistropreco") == F.lit("S")).alias("registropreco"),
            F.col("forprocessodata").alias("dtpub"),
            F.col("forprocessodatafimcred").alias("dtenc"),
            F.col("forprocessocotacaoid").alias("cotacaoid"),
            F.col("forprocessovalorestimado").alias("valorestimado"),
        )
    return src.derived("tenders", build)


def latest_tender(src: SourceTables) -> DataFrame:
    """The highest version of each tender (grouped ``max_by``, no window)."""
    t = tenders(src)
    cols = [c for c in t.columns if c != "numlic"]
    return (t.groupBy("numlic").agg(F.max_by(F.struct(*cols), F.col("versao")).alias("__t"))
            .select("numlic", "__t.*"))


def tender_counters(src: SourceTables) -> DataFrame:
    """Last tender number used per tenant, modality and year (0 when none)."""
    t = tenders(src).where(F.col("modalidade").isNotNull())
    return (t.groupBy("ugid", "modalidade", F.coalesce(F.col("anomod"), F.lit(0)).alias("ano"))
            .agg(F.coalesce(F.max("numpro"), F.lit(0)).cast("long").alias("ultimo")))


def link_quotes_to_tenders(src: SourceTables) -> DataFrame:
    """Copy tender id and process number onto the quotation header each tender came from."""
    headers = quote_headers(src).withColumn("proclic", F.lit(None).cast("string"))
    t = tenders(src).where(F.col("cotacaoid").isNotNull())
    best = (t.groupBy("ugid", "cotacaoid")
            .agg(F.max_by(F.struct("numlic", "proclic"), F.struct("numlic", "versao")).alias("__w"))
            .select("ugid", F.col("cotacaoid").alias("id_ant"), F.lit("S").alias("flg_cotacao"),
                    F.col("__w.numlic").alias("numlic"), F.col("__w.proclic").alias("proclic")))
    merged = merge_update(headers, best, ["ugid", "id_ant", "flg_cotacao"], ["numlic", "proclic"])
    return merged.select("ugid", "numorc", "id_cadorc", "numlic", "proclic")


def _proposal_lines(src: SourceTables) -> DataFrame:
    """Proposals joined to their line and to the line's request version, with a tender.

    Repeated lines give repeated rows here. All that is built on them takes distinct rows,
    so the lines are not gathered beforehand, which took most of a task's memory.
    """
    if (shared := src.derived("proposal_lines", lambda: None)) is not None:
        return shared
    lines = repeated_lines(src, ["itemcomprapedidoid", "itemcomprapedidoversao", "itemcompraordem",
                                            "itemcompranumitemseq", "itemcompramaterialid", "itemcompraquantidade",
                                            "itemcompraorigem", "itemcompraloteid"])
    props = src.itemcompraproposta
    p = (src.pedidocompra.where(F.col("pedidocompraforprocessoid").isNotNull())
         .select("pedidocompraid", "pedidocompraversao", "pedidocompraforprocessoid"))
    joined = (props.join(lines, ["itemcompraid", "itemcompraversao"], "inner")
              .join(p, (F.col("itemcomprapedidoid") == p["pedidocompraid"])
                    & (F.col("itemcomprapedidoversao") == p["pedidocompraversao"]), "inner"))
    return joined.select(
        F.col("pedidocompraforprocessoid").alias("numlic"),
        F.coalesce(F.col("itemcompranumitemseq"), F.col("itemcompraordem")).alias("item"),
        pad_number("itemcompraloteid", 8).alias("lotelic"),
        F.col("itemcomprapropfornecedorid").alias("codif"),
        F.col("itemcompramaterialid").alias("codreduz"),
        "itemcompraorigem", "itemcompraquantidade", "itemcomprapropvalorunitario", "itemcomprapropvalortotal")


def share_proposals(src: SourceTables) -> DataFrame:
    """Write the proposals with their lines once, for a run in which several jobs read them."""
    return src.pin("proposal_lines", stored(_proposal_lines(src), "proposal-lines"))


def _item_lines(src: SourceTables) -> DataFrame:
    """Proposal lines that count as tender items: those with a material, amendments apart."""
    return _proposal_lines(src).where(F.col("codreduz").isNotNull() & (F.col("itemcompraorigem") != 4))


def tender_items_split(src: SourceTables) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(items, rejects, before_uniqueness) for tender items.

    Duplicate offers are collapsed (supplier ignored) before quantities are summed,
    so a line's quantity counts once per distinct (price, total) pair.
    """
    def build():
        pl = _item_lines(src)
        # An item's offers count once for each cost centre that asked for the material, so
        # both sides are summed up before they meet and no pair of lines is ever formed.
        demand = (demand_lines(src).select(F.col("pedidocompraforprocessoid").alias("numlic"), "codreduz",
                                           F.col("item").alias("item_dem"), "codccusto")
                  .where(F.col("numlic").isNotNull()).groupBy("numlic", "codreduz", "item_dem")
                  .agg(F.min("codccusto").alias("codccusto"), (F.count_distinct("codccusto") + F.max(
                      F.col("codccusto").isNull().cast("int"))).alias("__centres")))
        zero = F.lit(0)
        collapsed = pl.select(
            "numlic", "lotelic", "item", "codreduz",
            F.coalesce(F.col("itemcompraquantidade"), zero).alias("q"),
            F.coalesce(F.col("itemcomprapropvalorunitario"), zero).alias("p"),
            F.coalesce(F.col("itemcomprapropvalortotal"), zero).alias("t")).distinct()
        offered = collapsed.groupBy("numlic", "lotelic", "item", "codreduz").agg(
            F.sum("q").alias("quan"), F.avg("p").cast("decimal(38,8)").alias("vaun"), F.sum("t").alias("vato"))
        times = F.coalesce("__centres", F.lit(1))
        grouped = offered.join(demand, ["numlic", "codreduz"], "left").select(
            "numlic", "lotelic", "item", "item_dem", "codreduz", "codccusto",
            (F.col("quan") * times).cast("decimal(38,4)").alias("quan"), "vaun",
            (F.col("vato") * times).cast("decimal(38,4)").alias("vato"))
        good, dups = keep_unique(grouped, ["numlic", "item"],
                                 [F.col("item_dem").asc_nulls_first(), F.col("lotelic").asc_nulls_first(),
                                  F.col("codreduz").asc_nulls_first(), F.col("codccusto").asc_nulls_first(),
                                  F.col("quan").asc_nulls_first(), F.col("vaun").asc_nulls_first(),
                                  F.col("vato").asc_nulls_first()], null_reason=None)
        cols = ["numlic", "item", "lotelic", "item_dem", "codreduz", "codccusto", "quan", "vaun", "vato"]
        return good.select(*cols), dups, grouped
    return src.derived("tender_items", build)


def tender_items(src: SourceTables) -> DataFrame:
    return tender_items_split(src)[0]


def tender_lots(src: SourceTables) -> DataFrame:
    """One lot per tender and lot code found on the lines that tender items come from, refused ones included."""
    return (_item_lines(src).where(F.col("lotelic").isNotNull()).select("numlic", "lotelic").distinct()
            .withColumn("descr", F.concat(F.lit("Lote "), F.col("lotelic"))))


DETAIL_COLUMNS = ["numlic", "item", "item_cadprolic", "codreduz", "codccusto", "quan"]


def tender_item_details(src: SourceTables, existing: DataFrame | None = None) -> DataFrame:
    """Insert tender items missing from the detail table; existing rows stay untouched."""
    new = tender_items(src).select("numlic", "item", F.col("item").alias("item_cadprolic"),
                                   "codreduz", "codccusto", "quan")
    if existing is None:
        existing = new.limit(0)
    return merge_insert_missing(existing.select(*DETAIL_COLUMNS), new, ["numlic", "item"])


PROPOSAL_COLUMNS = ["codif", "numlic", "itemp", "item", "lotelic", "sessao", "quan1", "vaun1", "vato1",
                    "status", "subem"]


def proposals_split(src: SourceTables) -> tuple[DataFrame, DataFrame]:
    """(proposals, rejects): supplier proposals per tender item and price."""
    def build():
        pl = _proposal_lines(src)
        collapsed = pl.select("codif", "numlic", "lotelic", F.col("item").alias("itemp"),
                              F.col("itemcompraquantidade").alias("q"),
                              F.col("itemcomprapropvalorunitario").alias("vaun1"),
                              F.col("itemcomprapropvalortotal").alias("t")).distinct()
        grouped = (collapsed.groupBy("codif", "numlic", "lotelic", "itemp", "vaun1")
                   .agg(F.sum("q").cast("decimal(38,4)").alias("quan1"),
                        F.sum("t").cast("decimal(38,4)").alias("vato1"))
                   .select("codif", "numlic", "itemp", F.col("itemp").alias("item"), "lotelic",
                           F.lit(1).alias("sessao"), "quan1", "vaun1", "vato1",
                           F.lit("C").alias("status"), F.lit(1).alias("subem")))
        good, dups = keep_unique(grouped, ["numlic", "itemp", "codif"],
                                 [F.col("vaun1").asc_nulls_first(), F.col("lotelic").asc_nulls_first(),
                                  F.col("quan1").asc_nulls_first(), F.col("vato1").asc_nulls_first()],
                                 null_reason=None)
        return good.select(*PROPOSAL_COLUMNS), dups
    return src.derived("proposals", build)


def proposals(src: SourceTables) -> DataFrame:
    return proposals_split(src)[0]


def tender_sessions(src: SourceTables) -> DataFrame:
    """Session 1 of every tender version."""
    return tenders(src).select(
        "numlic", "versao", F.lit(1).alias("sessao"), "comp", "dtenc", F.lit("T").alias("tipo"),
        F.lit("O").alias("origem"), F.lit(None).cast("date").alias("dtreal"),
        F.lit(None).cast("string").alias("horreal"), F.lit(None).cast("string").alias("horenc"))


def item_status(src: SourceTables) -> DataFrame:
    """Items of concluded tenders (any version with status class 3), marked closed."""
    concluded = tenders(src).where(F.col("comp") == 3).select("numlic")
    return (tender_items(src).join(concluded, "numlic", "left_semi")
            .select("numlic", "item", F.lit(1).alias("sessao"), F.lit("I_ENCERRAMENTO").alias("status")))


def bid_rounds(src: SourceTables) -> DataFrame:
    """Every proposal still in contention as a round-1 bid with final status."""
    return (proposals(src).where(F.col("subem") == 1)
            .select("codif", "numlic", "itemp", "item", "lotelic", F.lit(1).alias("rodada"),
                    F.lit("F").alias("status"), F.col("quan1").alias("quan"),
                    F.col("vaun1").alias("vaun"), F.col("vato1").alias("vato")))


def final_bids(src: SourceTables) -> DataFrame:
    """Proposals of known tenders with the tender item's quantity, material and cost centre."""
    known = tenders(src).select("numlic")
    props = (proposals(src).where((F.col("status") == "C") & (F.col("subem") == 1))
             .join(known, "numlic", "left_semi"))
    items = tender_items(src).select("numlic", "item", F.col("quan").alias("qtd_item"), "codreduz", "codccusto")
    return (props.join(items, ["numlic", "item"], "left")
            .select("codif", "numlic", "itemp", "item", "quan1", "vaun1", "vato1", "qtd_item",
                    "codreduz", "codccusto"))


REGISTER_COLUMNS = ["numlic", "proclic", "modalidade", "anomod", "comp"]


def tender_register(src: SourceTables, existing: DataFrame | None = None) -> DataFrame:
    """Insert a summary row (from the highest version) for tenders not yet registered."""
    new = latest_tender(src).select(*REGISTER_COLUMNS)
    if existing is None:
        existing = new.limit(0)
    return merge_insert_missing(existing.select(*REGISTER_COLUMNS), new, ["numlic"])


# ---------------------------------------------------------------- queries

def run_tenders(spark: SparkSession, source_dir: str) -> DataFrame:
    return TargetStore.for_source(spark, source_dir).replace("tenders", tenders(SourceTables(spark, source_dir)).select(*TENDER_COLUMNS))


def run_tender_counters(spark: SparkSession, source_dir: str) -> DataFrame:
    return tender_counters(SourceTables(spark, source_dir))


def run_link_quotes_to_tenders(spark: SparkSession, source_dir: str) -> DataFrame:
    return link_quotes_to_tenders(SourceTables(spark, source_dir))


def run_tender_items(spark: SparkSession, source_dir: str) -> DataFrame:
    src, store = SourceTables(spark, source_dir), TargetStore.for_source(spark, source_dir)
    store.replace("tender_item_rejects", tender_items_split(src)[1])
    return store.replace("tender_items", tender_items(src))


def run_tender_lots(spark: SparkSession, source_dir: str) -> DataFrame:
    return tender_lots(SourceTables(spark, source_dir))


def run_tender_item_details(spark: SparkSession, source_dir: str) -> DataFrame:
    src, store = SourceTables(spark, source_dir), TargetStore.for_source(spark, source_dir)
    new = tender_items(src).select("numlic", "item", F.col("item").alias("item_cadprolic"),
                                   "codreduz", "codccusto", "quan")
    return store.insert_missing("tender_item_details", new, ["numlic", "item"]).select(*DETAIL_COLUMNS)


def run_proposals(spark: SparkSession, source_dir: str) -> DataFrame:
    src, store = SourceTables(spark, source_dir), TargetStore.for_source(spark, source_dir)
    good, rejects = proposals_split(src)
    store.replace("proposal_rejects", rejects)
    return store.replace("proposals", good)


def run_tender_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    return tender_sessions(SourceTables(spark, source_dir))


def run_item_status(spark: SparkSession, source_dir: str) -> DataFrame:
    return item_status(SourceTables(spark, source_dir))


def run_bid_rounds(spark: SparkSession, source_dir: str) -> DataFrame:
    return bid_rounds(SourceTables(spark, source_dir))


def run_final_bids(spark: SparkSession, source_dir: str) -> DataFrame:
    return final_bids(SourceTables(spark, source_dir))


def run_tender_register(spark: SparkSession, source_dir: str) -> DataFrame:
    new = latest_tender(SourceTables(spark, source_dir)).select(*REGISTER_COLUMNS)
    return TargetStore.for_source(spark, source_dir).insert_missing("tender_register", new, ["numlic"]).select(*REGISTER_COLUMNS)
