"""Checks over the whole extract: references that lead nowhere, and how far each purchase got."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import SourceTables
from .tenders import tenders

# Referring table and column -> the table it refers to. Names that are no table are
# kinds of record within `documentoitem` (on the left) or `cadastro` (on the right).
REFERENCES = {
    "material.materialhierarquiaid": "hierarquia",
    "pedidocompra.pedidocompraforprocessoid": "formalizacaoprocesso",
    "itemcompra.itemcomprapedidoid": "pedidocompra",
    "itemcompra.itemcompramaterialid": "material",
    "itemcompracotacao.itemcompraid": "itemcompra",
    "itemcompraproposta.itemcomprapropfornecedorid": "pessoa",
    "autorizacaofornecimentoitem.autforitemcompraid": "itemcompra",
    "movdocitem.movdocitemmaterialid": "material",
    "incorporacao.incorpundorcid": "unidadeorcamentaria",
    "incorporacao.incorpcontacontabilid": "contacontabil",
    "baixaincorporacao.registroitem": "incorporacao",
}
RECORDS = {"unidadeorcamentaria": "cadastro", "contacontabil": "cadastro", "autorizacaofornecimentoitem": "documentoitem",
           "movdocitem": "documentoitem", "baixaincorporacao": "documentoitem"}


def _rows(src: SourceTables, name: str) -> DataFrame:
    return src.records(RECORDS[name], name) if name in RECORDS else src.table(name)


def extract_integrity(src: SourceTables) -> DataFrame:
    """Per reference: rows, NULLs, rows whose value the other table lacks, and distinct such values.

    Rows are counted per value before they meet the other table, so a value that most
    rows share is one row in the join.
    """
    def check(reference: str, target: str) -> DataFrame:
        table, column = reference.split(".")
        values = _rows(src, table).groupBy(F.col(column).cast("long").alias("value")).agg(F.count(F.lit(1)).alias("n"))
        other = _rows(src, target)
        ids = other.select(F.col("registroid" if target in RECORDS else other.columns[0]).alias("value"), F.lit(True).alias("known")).distinct()
        missing = F.col("value").isNotNull() & F.col("known").isNull()
        count = lambda cond: F.coalesce(F.sum(F.when(cond, F.col("n"))), F.lit(0)).cast("long")
        return values.join(ids, "value", "left").agg(
            F.lit(reference).alias("reference"), count(F.lit(True)).alias("n_rows"), count(F.col("value").isNull()).alias("n_null"),
            count(missing).alias("n_orphans"), F.count(F.when(missing, F.lit(1))).alias("n_orphan_values"))

    return reduce(DataFrame.unionByName, [check(*pair) for pair in REFERENCES.items()])


def purchase_trace(src: SourceTables) -> DataFrame:
    """Every request line through quotation, tender, award and order, with the last stage it reached.

    Offers, proposals and orders are summed up per line before they are joined, so nothing multiplies.
    """
    latest = src.itemcompra.groupBy("itemcompraid").agg(F.max_by(F.struct(
        F.col("itemcompramaterialid").alias("codreduz"), F.col("itemcompraquantidade").alias("quantity"),
        F.col("itemcomprapedidoid").alias("pedidocompraid"), F.col("itemcomprapedidoversao").alias("pedidocompraversao")), "itemcompraversao").alias("line")
    ).select("itemcompraid", "line.*")
    requests = src.pedidocompra.select("pedidocompraid", "pedidocompraversao", F.col("pedidocompraugid").alias("ugid"),
                                       F.col("pedidocompraforprocessoid").alias("numlic"), F.col("pedidocompradata").alias("requested_on"))
    suppliers = lambda df, column, name: df.groupBy("itemcompraid").agg(F.count_distinct(column).alias(name))
    dates = src.records("documento", "autorizacaofornecimento").select("registroid", "autfordataemissao")
    ordered = (src.records("documentoitem", "autorizacaofornecimentoitem").where("autforitemcompraid is not null")
               .join(dates, "registroid", "left").groupBy(F.col("autforitemcompraid").alias("itemcompraid"))
               .agg(F.count_distinct("registroid").alias("n_orders"), F.sum("autforitemqtdeaut").alias("ordered_quantity"),
                    F.min("autfordataemissao").alias("first_order")))
    concluded = tenders(src).where("comp = 3").select("numlic", F.lit(True).alias("concluded")).distinct()
    joined = (latest.join(requests, ["pedidocompraid", "pedidocompraversao"], "left").join(concluded, "numlic", "left")
              .join(suppliers(src.itemcompracotacao, "itemcompracotacaofornecedorid", "n_quotes"), "itemcompraid", "left")
              .join(suppliers(src.itemcompraproposta, "itemcomprapropfornecedorid", "n_proposals"), "itemcompraid", "left")
              .join(ordered, "itemcompraid", "left"))
    known = joined.fillna(0, ["n_quotes", "n_proposals", "n_orders"]).withColumn("concluded", F.coalesce("concluded", F.lit(False)))
    bid = F.col("n_proposals") > 0
    stage = (F.when(F.col("n_orders") > 0, "ordered").when(bid & F.col("concluded"), "awarded")
             .when(bid | F.col("numlic").isNotNull(), "tendered").when(F.col("n_quotes") > 0, "quoted").otherwise("requested"))
    return known.select("itemcompraid", "ugid", "numlic", "codreduz", "quantity", "requested_on", "n_quotes", "n_proposals", "concluded", "n_orders",
                        F.coalesce("ordered_quantity", F.lit(0)).cast("decimal(38,4)").alias("ordered_quantity"), "first_order", stage.alias("stage"))


def run_extract_integrity(spark: SparkSession, source_dir: str) -> DataFrame:
    return extract_integrity(SourceTables(spark, source_dir))


def run_purchase_trace(spark: SparkSession, source_dir: str) -> DataFrame:
    return purchase_trace(SourceTables(spark, source_dir))
