import corpus_pipeline as pipeline

from .corpus import documents, odd_texts

# A made-up credential.
SECRET = 'token = "9f8e7d6c5b4a39281706f5e4d3c2b1a0"'


def corpus(spark, tmp_path):
    """A folder with documents, labels and a benchmark, made up for the test."""
    texts = [t for t in odd_texts(3, n=40) if t] + ["a plain text that ends here", f"keep this {SECRET} here", None, ""]
    texts += [f"you utter nitwit {i} " + "river house tree " * 4 for i in range(30)] + [f"lovely {i} " + "river house tree " * 4 for i in range(60)]
    bench = " ".join(f"exam{i}" for i in range(20))
    texts.append(f"before {bench} after")
    rows = documents(spark, texts, lang="en", score="x", doc="y", features=1)
    rows = rows.withColumn("n_chars", rows.doc_id * 0)
    rows.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int("nitwit" in (t or ""))) for i, t in enumerate(texts)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, bench)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    return texts, rows.columns


def test_stages_take_effect_and_keep_columns(spark, tmp_path):
    texts, columns = corpus(spark, tmp_path)
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    clean = pipeline.drop_toxic(spark, docs, str(tmp_path))
    left = {r.doc_id for r in clean.collect()}
    assert clean.columns == columns and not [i for i in left if "nitwit" in (texts[i] or "")]
    assert len(left) > len(texts) - 36
    single = pipeline.drop_near_duplicates(spark, docs.union(docs.limit(3)), str(tmp_path))
    ids = [r.doc_id for r in single.collect()]
    assert single.columns == columns and len(ids) == len(set(ids)) < len(texts)
    free = pipeline.drop_contaminated(spark, docs, str(tmp_path))
    assert free.columns == columns and {r.doc_id for r in free.collect()} == set(range(len(texts) - 1))
    hidden = pipeline.redact_secrets(spark, docs, str(tmp_path))
    rows = {r.doc_id: r for r in hidden.collect()}
    changed = [i for i, t in enumerate(texts) if rows[i].text != t]
    assert hidden.columns == columns and [texts[i] for i in changed] == [f"keep this {SECRET} here"]
    assert rows[changed[0]].n_chars == len(rows[changed[0]].text)
    assert pipeline.encode_tokens(spark, docs, str(tmp_path)).where("text != ''").count() == sum(bool(t) for t in texts)


def test_rows_that_share_an_id_are_judged_by_their_texts(spark, tmp_path):
    one, two = "a long text on rivers and trees and how both of them grow", "another quite different text on music and dance in old towns"
    docs = documents(spark, [one, two, two, one + " more", None, None, "x y", two], ids=[5, 5, 5, 7, 8, 9, None, None], row_key="clash", repeated="clash")
    kept = pipeline.drop_near_duplicates(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns
    texts = [r.text for r in kept.collect()]
    assert sorted(texts, key=str) == sorted([None, None, "x y", two, *[t for t in texts if t and t.startswith(one)]], key=str)
    assert len([t for t in texts if t and t.startswith(one)]) == 1


def test_copies_a_little_over_four_fifths_alike_go(spark, tmp_path):
    words = [f"w{i}" for i in range(104)]
    # Two changed words touch 10 of 100 shingles: 90 of 110 are shared.
    edited = [*words[:30], "x", *words[31:60], "y", *words[61:]]
    kept = pipeline.drop_near_duplicates(spark, documents(spark, [" ".join(words), " ".join(edited)]), str(tmp_path))
    assert [r.doc_id for r in kept.collect()] == [0]


def test_whole_run(spark, tmp_path):
    texts, _ = corpus(spark, tmp_path)
    rows = pipeline.run(spark, str(tmp_path)).collect()
    assert 20 < len(rows) < len(texts) and not [r for r in rows if "nitwit" in r.text or SECRET in r.text]
