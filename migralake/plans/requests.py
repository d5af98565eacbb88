"""Purchase-request lines: deduplication, validation, numbering and document numbers.

Request lines (``itemcompra``) arrive with exact repeated rows and stale versions.
Rows that share ``(itemcompraid, itemcompraversao)`` are copies of one another, so
deduplicating on that key is the same as deduplicating whole rows. A run of many
jobs writes the deduplicated lines once and shares them (see ``share_lines``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import document_number
from ..operators.copies import expand_copies
from ..operators.numbering import number_rows
from ..operators.quarantine import first_failing_rule
from ..sources.session import scratch_dir, stored
from ..sources.tables import SourceTables
from ..sources.targets import TargetStore

LINE_KEY = ["itemcompraid", "itemcompraversao"]


def distinct_lines(src: SourceTables, cols: list[str] | None = None) -> DataFrame:
    """Request lines with exact repeats removed, pruned to ``cols`` (all when None).

    Columns are pruned before copies are merged, so the scan and the shuffle carry only
    what the job uses. After ``share_lines`` the written lines are read instead.
    """
    lines = src.derived("distinct_request_lines", lambda: None)
    if lines is None:
        lines = src.itemcompra
        pruned = lines if cols is None else lines.select(*dict.fromkeys(LINE_KEY + cols))
        return pruned.dropDuplicates(LINE_KEY)
    return lines if cols is None else lines.select(*dict.fromkeys(LINE_KEY + cols))


def repeated_lines(src: SourceTables, cols: list[str]) -> DataFrame:
    """Request lines for jobs that drop repeats later on anyway; exact repeats may still be there."""
    lines = src.derived("distinct_request_lines", lambda: None)
    return (src.itemcompra if lines is None else lines).select(*dict.fromkeys(LINE_KEY + cols))


def share_lines(src: SourceTables) -> DataFrame:
    """Write the deduplicated lines once, for a run in which many jobs read them."""
    path = scratch_dir(src.spark, "distinct-request-lines")
    src.itemcompra.dropDuplicates(LINE_KEY).write.parquet(path)
    return src.pin("distinct_request_lines", src.spark.read.schema(src.itemcompra.schema).parquet(path))


DEDUP_COLUMNS = ["itemcompraid", "itemcompraversao", "itemcomprapedidoid", "itemcomprapedidoversao",
                 "itemcompraordem", "itemcompramaterialid", "itemcompraquantidade", "itemcompraorigem"]


def request_line_dedup(src: SourceTables) -> DataFrame:
    """Each distinct request line once; NULLs compare equal to NULLs."""
    return src.itemcompra.distinct().select(*DEDUP_COLUMNS)


def request_line_numbering(src: SourceTables) -> DataFrame:
    """Gap-free surrogate key over distinct lines, in request, version, order, line order."""
    lines = request_line_dedup(src).select("itemcompraid", "itemcompraversao", "itemcomprapedidoid",
                                           "itemcomprapedidoversao", "itemcompraordem")
    order = ["itemcomprapedidoid", "itemcomprapedidoversao", "itemcompraordem", "itemcompraid", "itemcompraversao"]
    return number_rows(lines, order, "seq").select("seq", "itemcompraid", "itemcompraversao")


LINE_RULES = ("orphan_request", "null_material", "unknown_material", "null_quantity", "zero_quantity")


def request_line_checks(src: SourceTables) -> DataFrame:
    """Every request line (repeats included) with the first failing rule, or 'ok'.

    Identical rows are grouped first (map-side combined), the foreign-key checks run
    once per distinct row, and each group is expanded back to its multiplicity: one
    copy keeps the row's verdict and the others become 'repeat' when the row passes
    the row rules. The output is therefore the same multiset as a per-row check.
    """
    lines = src.itemcompra
    groups = lines.groupBy(*lines.columns).agg(F.count(F.lit(1)).alias("__copies"))
    requests = src.pedidocompra.select(F.col("pedidocompraid").alias("__rid"),
                                       F.col("pedidocompraversao").alias("__rver"), F.lit(True).alias("__has_req"))
    materials = src.material.select(F.col("materialid").alias("__mid"), F.lit(True).alias("__has_mat"))
    checked = (groups
               .join(requests, (groups["itemcomprapedidoid"] == requests["__rid"])
                     & (groups["itemcomprapedidoversao"] == requests["__rver"]), "left")
               .join(materials, groups["itemcompramaterialid"] == materials["__mid"], "left"))
    qty = F.col("itemcompraquantidade")
    rule = first_failing_rule([
        ("orphan_request", F.col("__has_req").isNull()),
        ("null_material", F.col("itemcompramaterialid").isNull()),
        ("unknown_material", F.col("__has_mat").isNull()),
        ("null_quantity", qty.isNull()),
        ("zero_quantity", qty == F.lit(0)),
    ])
    verdicts = stored(checked.select(*LINE_KEY, rule.alias("__rule"), F.col("__copies").cast("long").alias("__copies")), "line-verdicts")
    first = verdicts.select(*LINE_KEY, F.coalesce(F.col("__rule"), F.lit("ok")).alias("reason"))
    repeats = expand_copies(verdicts.where(F.col("__copies") > 1), F.col("__copies") - 1)
    rest = repeats.select(*LINE_KEY, F.coalesce(F.col("__rule"), F.lit("repeat")).alias("reason"))
    out = first.unionByName(rest)
    return out.select(*LINE_KEY, "reason", (F.col("reason") == F.lit("ok")).alias("good"))


def document_numbers(src: SourceTables) -> DataFrame:
    """Request document numbers ``00042/24`` and the note that quotes them."""
    p = src.pedidocompra
    numero = document_number("pedidocomprapedido", "pedidocompraano", 5)
    obs = F.concat(F.lit("Nº Solicitação: "), numero,
                   F.coalesce(F.concat(F.lit(" - "), F.col("pedidocompraobservacao")), F.lit("")))
    return p.select("pedidocompraid", "pedidocompraversao", numero.alias("numero"), obs.alias("obs"))


def run_request_line_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    return request_line_dedup(SourceTables(spark, source_dir))


def run_request_line_numbering(spark: SparkSession, source_dir: str) -> DataFrame:
    return request_line_numbering(SourceTables(spark, source_dir))


def load_request_lines(store: TargetStore, src: SourceTables) -> tuple[DataFrame, DataFrame]:
    """Write the loadable request lines and, apart, the rejected ones with their reason."""
    checks = store.replace("request_line_checks", request_line_checks(src))
    return (store.replace("request_lines", checks.where(F.col("good"))),
            store.replace("request_line_rejects", checks.where(~F.col("good"))))


def run_request_line_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    good, rejects = load_request_lines(TargetStore.for_source(spark, source_dir), SourceTables(spark, source_dir))
    return good.unionByName(rejects)


def run_document_numbers(spark: SparkSession, source_dir: str) -> DataFrame:
    return document_numbers(SourceTables(spark, source_dir))
