"""Streaming jobs: results do not depend on the batch split and survive a restart."""

from pyspark.sql import functions as F

from migralake.streaming.jobs import asset_book_value_stream, request_line_stream_dedup


def _split(df, folder, parts):
    """Write ``df`` as ``parts`` files in ``folder``, one per round-robin slice."""
    tagged = df.withColumn("__slice", F.abs(F.xxhash64(*df.columns)) % parts)
    for i in range(parts):
        tagged.where(F.col("__slice") == i).drop("__slice").coalesce(1).write.mode("append").parquet(folder)


def test_request_line_dedup_across_batches_and_restart(spark, data_root, scratch_dir):
    lines = spark.read.parquet(f"{data_root}/odd/itemcompra.parquet")
    incoming = f"{scratch_dir}/incoming"
    _split(lines, incoming, 3)
    work = f"{scratch_dir}/work"
    request_line_stream_dedup(spark, incoming, work, max_files_per_trigger=1)
    # Later files repeat rows already written; a restart from the checkpoint must drop them.
    _split(lines, incoming, 2)
    out = request_line_stream_dedup(spark, incoming, work, max_files_per_trigger=1)
    assert out.count() == lines.distinct().count()
    assert out.exceptAll(lines.distinct()).count() == 0


def test_book_value_stream_matches_batch(spark, data_root, scratch_dir):
    src = f"{data_root}/odd"
    history = spark.read.parquet(f"{src}/incorporacaohistorico.parquet")
    assets = spark.read.parquet(f"{src}/incorporacao.parquet")
    incoming = f"{scratch_dir}/history"
    _split(history, incoming, 3)
    work = f"{scratch_dir}/work"
    asset_book_value_stream(spark, incoming, assets, work, max_files_per_trigger=1)
    _split(history, incoming, 2)  # exact repeats arriving late count once
    streamed = asset_book_value_stream(spark, incoming, assets, work, max_files_per_trigger=1)
    batch = asset_book_value_stream(spark, f"{src}/incorporacaohistorico.parquet", assets, f"{scratch_dir}/once")
    assert sorted(streamed.collect()) == sorted(batch.collect())
    assert streamed.count() == assets.count()


def test_registered_stream_resumes(spark, data_root):
    """A second run finds the first one's checkpoint and adds nothing."""
    from migralake.streaming.jobs import run_request_line_stream_dedup

    once = run_request_line_stream_dedup(spark, f"{data_root}/sf0.001")
    rows, files = once.count(), sorted(once.inputFiles())
    twice = run_request_line_stream_dedup(spark, f"{data_root}/sf0.001")
    assert (twice.count(), sorted(twice.inputFiles())) == (rows, files)
