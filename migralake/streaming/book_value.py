"""Per-asset book value kept current while asset-history rows arrive as a stream.

The history stream is filtered to revaluations (action 10), exact repeated rows
are dropped with streaming deduplication (so a copy arriving in a later batch is
not counted twice), both amounts are parsed, and a stream-static join keeps the
rows of known assets. A streaming aggregation then holds, per asset, the sum of
revaluation deltas and their count.

Each micro-batch emits the assets it changed (update mode). ``foreachBatch``
writes them to ``<changes>/batch_id=<id>``, overwriting that batch's folder, so a
batch replayed after a failure rewrites the same rows instead of adding more.
The upserted table is read as the latest change per asset, joined to the static
register: book value = acquisition value (0 when NULL) + revaluation deltas.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.amounts import parse_br_amount
from ..sources.schemas import SOURCE_SCHEMAS
from .state import use_rocksdb_state, watch_path

REVALUATION = 10
MONEY = "decimal(38,4)"


def revaluation_totals_stream(spark: SparkSession, history_path: str, incorporacao: DataFrame,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming per-asset totals of revaluation deltas (state: one row per asset)."""
    reader = spark.readStream.schema(SOURCE_SCHEMAS["incorporacaohistorico"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    history = reader.parquet(watch_path(history_path))
    revaluations = history.where(F.col("incorporacaohistoricoacao") == REVALUATION).dropDuplicates()
    de = parse_br_amount("incorporacaohistoricode")
    para = parse_br_amount("incorporacaohistoricopara")
    deltas = (revaluations.select("incorporacaoid", (para - de).cast(MONEY).alias("delta"))
              .where(F.col("delta").isNotNull()))
    known = deltas.join(incorporacao.select("incorporacaoid"), "incorporacaoid", "left_semi")
    return (known.groupBy(F.col("incorporacaoid").alias("codigo_pat"))
            .agg(F.sum("delta").cast(MONEY).alias("revaluations"),
                 F.count(F.lit(1)).alias("n_revaluations")))


def start_book_value_stream(spark: SparkSession, history_path: str, incorporacao: DataFrame,
                            changes_path: str, checkpoint_path: str,
                            max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start the stream that upserts per-asset revaluation totals into ``changes_path``."""
    use_rocksdb_state(spark)
    totals = revaluation_totals_stream(spark, history_path, incorporacao, max_files_per_trigger)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{changes_path}/batch_id={batch_id}")

    writer = (totals.writeStream.outputMode("update").foreachBatch(upsert)
              .option("checkpointLocation", checkpoint_path))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_book_values(spark: SparkSession, changes_path: str, incorporacao: DataFrame) -> DataFrame:
    """Book value and revaluation count per asset from the latest upserted totals."""
    assets = incorporacao.select(F.col("incorporacaoid").alias("codigo_pat"), "incorporacaovalorincorp")
    try:
        changes = spark.read.schema(
            "codigo_pat long, revaluations decimal(38,4), n_revaluations long, batch_id long"
        ).parquet(changes_path)
    except AnalysisException:
        latest = spark.createDataFrame([], "codigo_pat long, revaluations decimal(38,4), n_revaluations long")
    else:
        latest = (changes.groupBy("codigo_pat")
                  .agg(F.max_by(F.struct("revaluations", "n_revaluations"), "batch_id").alias("v"))
                  .select("codigo_pat", "v.revaluations", "v.n_revaluations"))
    joined = assets.join(latest, "codigo_pat", "left")
    return joined.select(
        "codigo_pat",
        (F.coalesce(F.col("incorporacaovalorincorp"), F.lit(0)) + F.coalesce(F.col("revaluations"), F.lit(0)))
        .cast(MONEY).alias("valor"),
        F.coalesce(F.col("n_revaluations"), F.lit(0)).cast("long").alias("n_revaluations"))
