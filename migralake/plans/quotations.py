"""Quotations: headers, demand lines, quotation items, supplier totals and the price grid.

A purchase request is either unquoted (it gets its own numbered document) or tied to
a price quotation (it takes the quotation's number). Request lines give the demand;
quotation offers (``itemcompracotacao``) give supplier prices per line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import cut, pad_number, year_suffix
from ..operators.numbering import number_rows
from ..operators.quarantine import keep_unique
from ..sources.session import stored
from ..sources.tables import SourceTables
from ..sources.targets import TargetStore
from .catalog import catalog_crosswalk
from .requests import distinct_lines

HEADER_COLUMNS = ["ugid", "numorc", "id_cadorc", "pedidocompraversao", "flg_cotacao", "id_ant", "num", "ano",
                  "numlic", "status", "liberado", "codccusto"]


def header_candidates(pedidocompra: DataFrame) -> DataFrame:
    """Every request version as a header candidate, before the uniqueness rule.

    Unquoted requests (flag N) are numbered inside (tenant, year) by date (NULL
    last), id and version with the balanced numbering operator, since one tenant
    holds most requests; quoted ones (flag S) take the quotation id.
    """
    p = pedidocompra.select("pedidocompraid", "pedidocompraversao", "pedidocompraugid", "pedidocompraano",
                            "pedidocompradata", "pedidocomprasituacao", "pedidocompraunidorcid",
                            "pedidocompracotacaoid", "pedidocompraforprocessoid")
    unquoted = number_rows(
        p.where(F.col("pedidocompracotacaoid").isNull()),
        [F.col("pedidocompradata").asc_nulls_last(), "pedidocompraid", "pedidocompraversao"],
        "n", within=["pedidocompraugid", "pedidocompraano"])
    tender = F.col("pedidocompraforprocessoid")
    situation = F.col("pedidocomprasituacao")
    n_side = unquoted.select(
        "*",
        F.lit("N").alias("flg_cotacao"),
        F.concat(F.lit("9"), pad_number(F.col("n"), 4)).alias("num"),
        F.col("pedidocompraid").alias("id_ant"),
        tender.alias("numlic"),
        F.when(tender.isNotNull(), F.lit("EC")).when(situation == 2, F.lit("AB"))
         .when(situation == 3, F.lit("AP")).otherwise(F.lit("CA")).alias("status"),
    ).drop("n")
    s_side = p.where(F.col("pedidocompracotacaoid").isNotNull()).select(
        "*",
        F.lit("S").alias("flg_cotacao"),
        pad_number(F.col("pedidocompracotacaoid"), 5).alias("num"),
        F.col("pedidocompracotacaoid").alias("id_ant"),
        F.lit(None).cast("long").alias("numlic"),
        F.when(situation == 2, F.lit("EC")).otherwise(F.lit("CA")).alias("status"),
    )
    both = n_side.unionByName(s_side)
    return both.select(
        F.col("pedidocompraugid").alias("ugid"),
        F.concat(F.col("num"), F.lit("/"), year_suffix("pedidocompraano")).alias("numorc"),
        F.col("pedidocompraid").alias("id_cadorc"),
        "pedidocompraversao", "flg_cotacao", "id_ant", "num",
        F.col("pedidocompraano").alias("ano"),
        "numlic", "status",
        F.when(tender.isNotNull(), F.lit("S")).otherwise(F.lit("N")).alias("liberado"),
        F.coalesce(F.col("pedidocompraunidorcid"), F.lit(0)).cast("long").alias("codccusto"),
        F.col("pedidocompradata").alias("__date"),
    )


def quote_headers_split(src: SourceTables) -> tuple[DataFrame, DataFrame]:
    """(headers, rejects): one header per (tenant, document number)."""
    def build():
        cand = header_candidates(src.pedidocompra)
        order = [F.col("__date").desc_nulls_first(), F.col("id_cadorc").asc(), F.col("pedidocompraversao").asc()]
        good, bad = keep_unique(cand, ["ugid", "numorc"], order, null_reason=None)
        null_key = F.col("numorc").isNull()
        nulls = cand.where(null_key).withColumn("reason", F.lit("null_key"))
        good = good.where(~null_key)
        bad = bad.where(~null_key).unionByName(nulls)
        return good.drop("__date"), bad.drop("__date")
    return src.derived("quote_headers", build)


def quote_headers(src: SourceTables) -> DataFrame:
    return quote_headers_split(src)[0].select(*HEADER_COLUMNS)


def header_crosswalk(src: SourceTables) -> DataFrame:
    """(tenant, flag, legacy id) -> header id; the largest id when several match."""
    return (quote_headers(src).groupBy("ugid", "flg_cotacao", "id_ant")
            .agg(F.max("id_cadorc").alias("id_cadorc")))


def _demand_source(src: SourceTables) -> DataFrame:
    """Origin-1 lines with a material, joined to their request by the line's own version."""
    lines = distinct_lines(src, ["itemcomprapedidoid", "itemcompraordem", "itemcompramaterialid",
                                            "itemcompraquantidade", "itemcompraorigem"])
    lines = lines.where((F.col("itemcompraorigem") == 1) & F.col("itemcompramaterialid").isNotNull())
    p = src.pedidocompra.select("pedidocompraid", "pedidocompraversao", "pedidocompraugid",
                                "pedidocompraunidorcid", "pedidocompracotacaoid", "pedidocompraforprocessoid")
    joined = lines.join(p, (lines["itemcomprapedidoid"] == p["pedidocompraid"])
                        & (lines["itemcompraversao"] == p["pedidocompraversao"]), "inner")
    quoted = F.col("pedidocompracotacaoid").isNotNull()
    return joined.select(
        F.col("pedidocompraugid").alias("ugid"),
        F.coalesce(F.col("pedidocompracotacaoid"), F.col("pedidocompraid")).alias("id_ant"),
        F.when(quoted, F.lit("S")).otherwise(F.lit("N")).alias("flg_cotacao"),
        F.col("itemcompraordem").alias("item"),
        F.col("itemcompramaterialid").alias("codreduz"),
        F.coalesce(F.col("pedidocompraunidorcid"), F.lit(0)).cast("long").alias("codccusto"),
        "pedidocompraforprocessoid",
        "itemcompraquantidade",
    )


DEMAND_KEY = ["ugid", "id_ant", "flg_cotacao", "item", "codreduz", "codccusto", "pedidocompraforprocessoid"]


def demand_lines(src: SourceTables) -> DataFrame:
    """Requested quantity per document, item, material, cost centre and tender."""
    def build():
        return (_demand_source(src).groupBy(*DEMAND_KEY)
                .agg(F.sum("itemcompraquantidade").cast("decimal(38,4)").alias("total_quantidade"))
                .withColumn("valor", F.lit(0).cast("decimal(18,4)")))
    return src.derived("demand_lines", build)


def quote_items_split(src: SourceTables) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(items, rejects, offered): demand without the tender key, remapped to codes and headers."""
    def build():
        keys = [k for k in DEMAND_KEY if k != "pedidocompraforprocessoid"]
        grouped = demand_lines(src).groupBy(*keys).agg(F.sum("total_quantidade").cast("decimal(38,4)").alias("quan"))
        xwalk = header_crosswalk(src)
        # Orphans and items both start from it.
        with_header = stored(grouped.join(xwalk, ["ugid", "flg_cotacao", "id_ant"], "left"), "demand-with-headers")
        orphans = with_header.where(F.col("id_cadorc").isNull()).withColumn("reason", F.lit("orphan"))
        matched = with_header.where(F.col("id_cadorc").isNotNull())
        good, dups = keep_unique(matched, ["id_cadorc", "item"],
                                 [F.col("codccusto").asc_nulls_first(), F.col("codreduz").asc_nulls_first(),
                                  F.col("quan").asc_nulls_first()], null_reason=None)
        codes = catalog_crosswalk(src)
        items = (good.join(codes, "codreduz", "left")
                 .select("id_cadorc", "item", F.col("item").alias("itemorc"), "codreduz",
                         F.coalesce(F.col("cadpro"), F.lit("")).alias("cadpro"), "codccusto", "quan",
                         F.lit(0).cast("decimal(18,4)").alias("vlruni")))
        return items, orphans.unionByName(dups), grouped
    return src.derived("quote_items", build)


def quote_items(src: SourceTables) -> DataFrame:
    return quote_items_split(src)[0]


def priced_offers(src: SourceTables, with_request: bool = True) -> DataFrame:
    """Quotation offers joined to their line and, when asked, to a quoted request."""
    if with_request and (shared := src.derived("priced_offers", lambda: None)) is not None:
        return shared
    offers = src.itemcompracotacao
    lines = distinct_lines(src, ["itemcomprapedidoid", "itemcomprapedidoversao", "itemcompraordem",
                                            "itemcompramaterialid", "itemcompraquantidade"])
    joined = offers.join(lines, ["itemcompraid", "itemcompraversao"], "inner")
    if not with_request:
        return joined
    p = (src.pedidocompra.where(F.col("pedidocompracotacaoid").isNotNull())
         .select("pedidocompraid", "pedidocompraversao", "pedidocompraugid", "pedidocompracotacaoid"))
    return joined.join(p, (joined["itemcomprapedidoid"] == p["pedidocompraid"])
                       & (joined["itemcomprapedidoversao"] == p["pedidocompraversao"]), "inner")


def share_offers(src: SourceTables) -> DataFrame:
    """Write the offers of quoted requests once, for a run in which several jobs read them."""
    return src.pin("priced_offers", stored(priced_offers(src), "priced-offers"))


def quote_supplier_totals(src: SourceTables) -> DataFrame:
    """Per tenant, quotation and supplier: sum of line values rounded to whole units first."""
    offers = priced_offers(src)
    people = src.pessoa.select(F.col("pessoaid").alias("codif"), cut("pessoanome", 70).alias("nome"))
    value = F.round(F.coalesce(F.col("itemcompracotacaovalorunitario"), F.lit(0))
                    * F.coalesce(F.col("itemcompraquantidade"), F.lit(0)), 0)
    totals = (offers.groupBy(F.col("pedidocompraugid").alias("ugid"),
                             F.col("pedidocompracotacaoid").alias("cotacaoid"),
                             F.col("itemcompracotacaofornecedorid").alias("codif"))
              .agg(F.sum(value).cast("decimal(38,4)").alias("valorc")))
    return totals.join(people, "codif", "inner").select("ugid", "cotacaoid", "codif", "nome", "valorc")


def quote_offers(src: SourceTables) -> DataFrame:
    """Every offer with the flagged winner's supplier and price copied onto its line.

    The winner of each line is a grouped aggregate over the flagged offers (combined
    map-side), joined back to all offers of the line; a line with a very large
    number of offers is then split by adaptive skew-join handling instead of being
    sorted in one task. With two flagged offers the larger (supplier, price) wins;
    with none, the winner columns are NULL.
    """
    offers = priced_offers(src)
    price = F.col("itemcompracotacaovalorunitario")
    qty = F.col("itemcompraquantidade")
    line = ["pedidocompraugid", "pedidocompracotacaoid", "itemcompraordem"]
    winners = (offers.where(F.col("itemcompracotacaovencedora") == F.lit("S"))
               .groupBy(*[F.col(k).alias(f"__w_{k}") for k in line])
               .agg(F.max(F.struct(F.col("itemcompracotacaofornecedorid").alias("s"), price.alias("p")))
                    .alias("__winner")))
    cond = None
    for k in line:
        c = offers[k].eqNullSafe(winners[f"__w_{k}"])
        cond = c if cond is None else cond & c
    joined = offers.join(winners, cond, "left")
    return joined.select(
        F.col("pedidocompraugid").alias("ugid"),
        F.col("pedidocompracotacaoid").alias("cotacaoid"),
        F.col("itemcompraordem").alias("item"),
        "itemcompraid",
        F.col("itemcompracotacaofornecedorid").alias("codif"),
        price.alias("vlruni"),
        F.round(price * qty, 0).cast("decimal(38,4)").alias("vlrtot"),
        F.col("itemcompracotacaovencedora").alias("vencedor"),
        F.col("itemcompracotacaoempatada").alias("empatado"),
        F.col("__winner.s").alias("ganhou"),
        F.col("__winner.p").alias("vlrganhou"),
    )


def winner_vs_lowest(src: SourceTables) -> DataFrame:
    """Per quotation line: the flagged winner's price against the lowest price offered."""
    o = src.itemcompracotacao
    price = F.col("itemcompracotacaovalorunitario")
    is_s = F.col("itemcompracotacaovencedora") == F.lit("S")
    agg = o.groupBy("itemcompraid", "itemcompraversao").agg(
        F.count(F.lit(1)).alias("n_offers"),
        F.count(F.when(is_s, F.lit(1))).alias("n_flagged"),
        F.min(price).alias("min_price"),
        F.max(F.when(is_s, F.struct(F.col("itemcompracotacaofornecedorid").alias("s"), price.alias("p"))))
         .alias("__w"))
    winner = F.col("__w.p")
    return agg.select(
        "itemcompraid", "itemcompraversao", "n_offers", "n_flagged", "min_price",
        winner.alias("winner_price"),
        (winner - F.col("min_price")).cast("decimal(19,4)").alias("excess"),
        F.when(winner.isNull() | F.col("min_price").isNull(), F.lit(None).cast("boolean"))
         .otherwise(winner == F.col("min_price")).alias("winner_is_lowest"),
    )


def supplier_win_rates(src: SourceTables) -> DataFrame:
    """Offers, priced offers and flagged wins per supplier, known or not."""
    o = src.itemcompracotacao
    stats = o.groupBy(F.col("itemcompracotacaofornecedorid").alias("codif")).agg(
        F.count(F.lit(1)).alias("offers"),
        F.count("itemcompracotacaovalorunitario").alias("priced_offers"),
        F.count(F.when(F.col("itemcompracotacaovencedora") == F.lit("S"), F.lit(1))).alias("wins"))
    people = src.pessoa.select(F.col("pessoaid").alias("codif"), F.col("pessoanome").alias("nome"))
    return (stats.join(people, "codif", "left")
            .select("codif", "nome", "offers", "priced_offers", "wins",
                    (F.col("wins").cast("double") / F.col("offers").cast("double")).alias("win_rate")))


def _material_offers(src: SourceTables) -> DataFrame:
    return (priced_offers(src, with_request=False)
            .where(F.col("itemcompramaterialid").isNotNull())
            .select(F.col("itemcompramaterialid").alias("codreduz"),
                    F.col("itemcompracotacaofornecedorid").alias("codif"),
                    F.col("itemcompracotacaovalorunitario").alias("price")))


def price_spread_by_material(src: SourceTables) -> DataFrame:
    """Count, min, max and mean of quoted unit prices per material (zero prices count)."""
    o = _material_offers(src)
    return o.groupBy("codreduz").agg(
        F.count(F.lit(1)).alias("n_offers"),
        F.count("price").alias("n_priced"),
        F.countDistinct("codif").alias("n_suppliers"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.avg("price").cast("double").alias("avg_price"))


def price_quantiles_by_material(src: SourceTables, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of quoted prices per material.

    ``percentile_approx`` keeps a mergeable quantile sketch per group (partial
    aggregation, so a hot material never gathers its prices in one place) and
    returns observed prices whose rank error is at most 1/accuracy of the count.
    """
    o = _material_offers(src).where(F.col("price").isNotNull())
    q = F.percentile_approx("price", [0.5, 0.9], accuracy)
    return (o.groupBy("codreduz").agg(F.count(F.lit(1)).alias("n_priced"), q.alias("__q"))
            .select("codreduz", "n_priced",
                    F.col("__q")[0].cast("decimal(18,4)").alias("p50"),
                    F.col("__q")[1].cast("decimal(18,4)").alias("p90")))


def suppliers_per_material(src: SourceTables) -> DataFrame:
    """Offers and distinct quoting suppliers per material.

    The distinct count is computed in two aggregation phases (distinct
    (material, supplier) pairs, combined map-side, then counted), which is exact;
    a HyperLogLog estimate would not be exact for small materials.
    """
    o = _material_offers(src)
    offers = o.groupBy("codreduz").agg(F.count(F.lit(1)).alias("n_offers"))
    pairs = o.select("codreduz", "codif").distinct()
    suppliers = pairs.groupBy("codreduz").agg(F.count("codif").alias("n_suppliers"))
    return offers.join(suppliers, "codreduz", "left").select(
        "codreduz", "n_offers", F.coalesce(F.col("n_suppliers"), F.lit(0)).cast("long").alias("n_suppliers"))


def material_demand_by_year(src: SourceTables) -> DataFrame:
    """Requested quantity, lines and requests per tenant, request year and material."""
    lines = distinct_lines(src, ["itemcomprapedidoid", "itemcomprapedidoversao",
                                            "itemcompramaterialid", "itemcompraquantidade"])
    p = src.pedidocompra.select("pedidocompraid", "pedidocompraversao", "pedidocompraugid", "pedidocompraano")
    joined = lines.join(p, (lines["itemcomprapedidoid"] == p["pedidocompraid"])
                        & (lines["itemcomprapedidoversao"] == p["pedidocompraversao"]), "inner")
    return joined.groupBy(F.col("pedidocompraugid").alias("ugid"), F.col("pedidocompraano").alias("year"),
                          F.col("itemcompramaterialid").alias("codreduz")).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.countDistinct("pedidocompraid").alias("n_requests"),
        F.coalesce(F.sum("itemcompraquantidade"), F.lit(0)).cast("decimal(38,4)").alias("quantity"))


# ---------------------------------------------------------------- loads and queries

def load_quote_headers(store: TargetStore, src: SourceTables) -> DataFrame:
    """Write the headers, their crosswalk from legacy ids, and the rejects."""
    good, rejects = quote_headers_split(src)
    store.replace("quote_header_rejects", rejects)
    loaded = store.replace("quote_headers", good.select(*HEADER_COLUMNS))
    store.replace("quote_header_crosswalk", loaded.groupBy("ugid", "flg_cotacao", "id_ant")
                  .agg(F.max("id_cadorc").alias("id_cadorc")))
    return loaded


def load_quote_items(store: TargetStore, src: SourceTables) -> DataFrame:
    """Write the items and the rejects."""
    items, rejects, _ = quote_items_split(src)
    store.replace("quote_item_rejects", rejects)
    return store.replace("quote_items", items)


def run_quote_headers(spark: SparkSession, source_dir: str) -> DataFrame:
    return load_quote_headers(TargetStore.for_source(spark, source_dir), SourceTables(spark, source_dir))


def run_demand_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return TargetStore.for_source(spark, source_dir).replace("demand_lines", demand_lines(SourceTables(spark, source_dir)))


def run_quote_items(spark: SparkSession, source_dir: str) -> DataFrame:
    return load_quote_items(TargetStore.for_source(spark, source_dir), SourceTables(spark, source_dir))


def run_quote_supplier_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return quote_supplier_totals(SourceTables(spark, source_dir))


def run_quote_offers(spark: SparkSession, source_dir: str) -> DataFrame:
    return quote_offers(SourceTables(spark, source_dir))


def run_quote_winner_vs_lowest(spark: SparkSession, source_dir: str) -> DataFrame:
    return winner_vs_lowest(SourceTables(spark, source_dir))


def run_supplier_win_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    return supplier_win_rates(SourceTables(spark, source_dir))


def run_price_spread_by_material(spark: SparkSession, source_dir: str) -> DataFrame:
    return price_spread_by_material(SourceTables(spark, source_dir))


def run_price_quantiles_by_material(spark: SparkSession, source_dir: str) -> DataFrame:
    return price_quantiles_by_material(SourceTables(spark, source_dir))


def run_approx_suppliers_per_material(spark: SparkSession, source_dir: str) -> DataFrame:
    return suppliers_per_material(SourceTables(spark, source_dir))


def run_material_demand_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return material_demand_by_year(SourceTables(spark, source_dir))
