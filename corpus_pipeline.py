"""Prepare a document table for training a language model, from raw texts to token ids.

Each stage takes the documents that the one before it kept and returns them with the same
columns; the last one returns their token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from migralake.llm.bpe import encode_and_decode, read_tokenizer
from migralake.llm.decontamination import find_contamination
from migralake.llm.near_duplicates import group_near_duplicates
from migralake.llm.secrets import redact
from migralake.llm.texts import documents, free_name, text_column, written
from migralake.llm.toxicity import fit_on_corpus


# Texts whose 5-word shingles are alike to so many percent teach a model the same thing; one of them is enough.
NEAR_COPY = 80


def _rows(docs: DataFrame) -> DataFrame:
    """Whole rows as the column ``doc``, beside their texts, so that no other column can clash with a document's own."""
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), "text")


def drop_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that are likelier clean than toxic. Null and empty texts are scored like any other."""
    return fit_on_corpus(spark, docs, source_dir).score(docs).where("score < 0.5").select("doc.*")


def _row_keys(docs: DataFrame) -> DataFrame:
    """``docs`` with a column that tells its rows apart: the id, or a hash of id and text where an id is missing or stands more than once."""
    key, again = free_name(docs, "row_key"), free_name(docs, "repeated")
    repeated = written(docs.groupBy("doc_id").count().where("count > 1 and doc_id is not null").select("doc_id", F.lit(True).alias(again)), "repeated-ids")
    own = F.when(F.col(again) | F.col("doc_id").isNull(), F.xxhash64("doc_id", "text")).otherwise(F.col("doc_id").cast("long"))
    return docs.join(repeated, "doc_id", "left").select(*docs.columns, own.alias(key), (F.coalesce(again, F.lit(False)) | F.col("doc_id").isNull()).alias(again))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id.

    Null and blank texts are near copies of nothing and stay. Rows that share an id or have
    none are told apart by their texts; of exact copies among them, one stays.
    """
    keyed = _row_keys(docs)
    key, again = keyed.columns[-2:]
    # Written first, so that Spark knows how small the keys are when it joins the texts to them.
    kept = written(group_near_duplicates(keyed, doc_id=key, similarity=NEAR_COPY).where("kept").select(F.col("doc_id").alias(key)).distinct(), "kept-keys")
    single = keyed.where(~F.col(again)).join(kept, key, "left_semi")
    shared = keyed.where(again).join(kept, key, "left_semi").dropDuplicates(["doc_id", "text"])
    return single.select(*docs.columns).unionByName(shared.select(*docs.columns))


def drop_contaminated(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that don't hold passages of the benchmark in earnest; null and empty texts hold none."""
    benchmark = spark.read.parquet(f"{source_dir}/benchmark.parquet")
    return find_contamination(_rows(docs), benchmark, doc_id="doc").where("not contaminated").select("doc_id.*")


def redact_secrets(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """All documents, with credentials replaced by a mask. Null and empty texts stay as they are."""
    clean = _rows(docs).select("doc", text_column(lambda texts: [redact(t) for t in texts], "string")("text").alias("clean"))
    value = {c: F.col("doc").getField(c) for c in docs.columns} | {"text": F.col("clean")}
    if "n_chars" in value:
        changed = ~F.col("clean").eqNullSafe(F.col("doc.text"))
        value["n_chars"] = F.when(changed, F.length("clean").cast(docs.schema["n_chars"].dataType)).otherwise(value["n_chars"])
    return clean.select(*[v.alias(c) for c, v in value.items()])


def encode_tokens(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``ids`` (packed little-endian unsigned 32-bit integers) and the text they decode to."""
    return encode_and_decode(docs, read_tokenizer()).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids", F.col("decoded").alias("text"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("secret scan", redact_secrets),
    ("token ids", encode_tokens),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages, each written to the shared checkpoint folder before the next one reads it."""
    docs = documents(spark, source_dir)
    for name, stage in STAGES:
        docs = written(stage(spark, docs, source_dir), name.replace(" ", "-"))
    return docs
