import pyarrow as pa

from migralake.llm.texts import BATCH_BYTES, STEP_BYTES, map_texts, small_batches, text_column

from .corpus import documents


def test_steps_see_a_bounded_part_of_the_texts(spark):
    texts = ["x" * (STEP_BYTES // 4)] * 9
    docs = documents(spark, texts).coalesce(1)
    seen = lambda part: [sum(map(len, part))] * len(part)
    rows = map_texts(docs, lambda part: {"seen": seen(part)}, "seen long").collect()
    assert len(rows) == 9 and max(r.seen for r in rows) <= 2 << 20
    assert max(r.seen for r in docs.select(text_column(seen, "long")("text").alias("seen")).collect()) <= 2 << 20


def test_small_batches_bound_what_a_worker_gets(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows]), pa.array([batch.nbytes])], names=["rows", "bytes"])

    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(setting)
    wide = spark.range(0, 6000, 1, 1).selectExpr("id", "repeat('x', 2000) AS text")
    with small_batches(spark):
        got = wide.mapInArrow(sizes, "rows long, bytes long").collect()
    assert sum(r.rows for r in got) == 6000 and max(r.bytes for r in got) < 1.1 * BATCH_BYTES
    assert spark.conf.get(setting) == before
