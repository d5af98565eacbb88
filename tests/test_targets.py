"""Versioned target tables: reruns, insert-only loads and slice reloads."""

import pytest
from pyspark.sql import functions as F

from migralake.plans import assets, catalog
from migralake.sources.tables import SourceTables
from migralake.sources.targets import TargetStore


def test_replace_is_idempotent_and_can_empty(spark, scratch_dir):
    store = TargetStore(spark, f"{scratch_dir}/t")
    df = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    first = sorted(store.replace("t", df).collect())
    assert sorted(store.replace("t", df).collect()) == first
    assert sorted(store.read("t").collect()) == first
    assert store.replace("t", df.limit(0)).count() == 0
    assert store.read("t").count() == 0


def test_rerun_with_null_key_parts_adds_nothing(spark, scratch_dir):
    store = TargetStore(spark, f"{scratch_dir}/nulls")
    rows = spark.createDataFrame([(1, None, "a"), (1, 2, "b"), (None, None, "c")], "k long, part long, v string")
    for _ in range(3):
        assert store.insert_missing("details", rows, ["k", "part"]).count() == 3


def test_insert_missing_never_overwrites(spark, scratch_dir):
    store = TargetStore(spark, f"{scratch_dir}/t")
    store.replace("r", spark.createDataFrame([(1, "old")], "k int, v string"))
    new = spark.createDataFrame([(1, "new"), (2, "new")], "k int, v string")
    once = sorted(store.insert_missing("r", new, ["k"]).collect())
    twice = sorted(store.insert_missing("r", new, ["k"]).collect())
    assert once == twice == [(1, "old"), (2, "new")]


def test_added_rows_may_bring_columns_and_older_parts_stay(spark, scratch_dir):
    store = TargetStore(spark, f"{scratch_dir}/t")
    store.replace("r", spark.createDataFrame([(1, "old")], "k int, v string"))
    first = store._parts("r")[0]["path"]
    store.add("r", spark.createDataFrame([(2, "new", "2024")], "k int, v string, load string"))
    fresh = TargetStore(spark, f"{scratch_dir}/t")
    assert sorted(map(tuple, fresh.read("r").collect()), key=str) == [(1, "old", None), (2, "new", "2024")]
    assert fresh._parts("r")[0]["path"] == first
    fresh.insert_missing("r", spark.createDataFrame([(1, "x"), (2, "y")], "k int, v string"), ["k"])
    assert len(fresh._parts("r")) == 2


def test_tables_replaced_together_change_together_or_not_at_all(spark, scratch_dir):
    store = TargetStore(spark, f"{scratch_dir}/t")
    one, two = (spark.createDataFrame([(i,)], "k int") for i in (1, 2))
    store.replace_together({"a": one, "b": one})
    with pytest.raises(Exception, match="broken on purpose"):
        store.replace_together({"a": two, "b": two.select(F.raise_error(F.lit("broken on purpose")).cast("int").alias("k"))})
    for reader in (store, TargetStore(spark, f"{scratch_dir}/t")):
        assert [reader.read(t).first().k for t in ("a", "b")] == [1, 1]
    store.replace("a", two)
    assert TargetStore(spark, f"{scratch_dir}/t").read("a").first().k == 2


def test_catalog_full_reload_reruns_to_the_same_state(spark, data_root, scratch_dir):
    src = SourceTables(spark, f"{data_root}/sf0.001")
    store = TargetStore(spark, f"{scratch_dir}/t")
    first = sorted(catalog.load_catalog(src, store).select("codreduz", "cadpro").collect())
    second = sorted(catalog.load_catalog(src, store).select("codreduz", "cadpro").collect())
    assert first == second
    assert store.read("material_groups").count() == src.hierarquia.where("hierarquianivel = 1").count()


def test_ledger_slice_reload(spark, data_root, scratch_dir):
    src = SourceTables(spark, f"{data_root}/sf0.001")
    store = TargetStore(spark, f"{scratch_dir}/t")
    ledger = assets.write_ledger(store, assets.asset_ledger(src))
    before = {r["codigo_mov"]: r for r in ledger.collect()}
    after = assets.reload_ledger_slice(store, src, "R")
    again = assets.reload_ledger_slice(store, src, "R")
    assert sorted(after.collect()) == sorted(again.collect())
    assert {r["codigo_mov"]: r for r in after.collect()} == before
    ids = sorted(r["codigo_mov"] for r in after.collect())
    assert ids == list(range(1, len(ids) + 1))

    # An empty new slice removes the old one and leaves the others untouched.
    empty = SourceTables(spark, frames={"incorporacaohistorico": src.incorporacaohistorico.limit(0),
                                        "incorporacao": src.incorporacao,
                                        "transferenciabem": src.transferenciabem,
                                        "transferenciabemitem": src.transferenciabemitem})
    emptied = assets.reload_ledger_slice(store, empty, "R")
    assert emptied.where(F.col("tipo_mov") == "R").count() == 0
    kept = {r["codigo_mov"]: r for r in emptied.collect()}
    assert kept == {k: v for k, v in before.items() if v["tipo_mov"] != "R"}
