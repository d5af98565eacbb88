"""Table operators: numbering, lookups, merges and quarantine, on small built inputs."""

from decimal import Decimal

from pyspark.sql import functions as F

from migralake.operators.lookup import lookup_default
from migralake.operators.merge import merge_accumulate, merge_insert_missing, merge_last_wins
from migralake.operators.numbering import number_after, number_rows
from migralake.operators.quarantine import keep_unique, split_by_rules


def test_number_rows_is_gap_free_with_a_hot_group(spark):
    # One group holds most rows, one group key is NULL, and order values repeat.
    rows = [("hot", i % 7, i) for i in range(3000)] + [("cold", 1, 1), ("cold", None, 2), (None, 5, 3)]
    df = spark.createDataFrame(rows, "g string, o int, tie int")
    out = number_rows(df, ["o", "tie"], "n", within=["g"], partitions=6)
    got = {g: sorted(r["n"] for r in out.where(F.col("g").eqNullSafe(g)).collect()) for g in ("hot", "cold", None)}
    assert got["hot"] == list(range(1, 3001))
    assert got["cold"] == [1, 2]
    assert got[None] == [1]
    cold = {r["tie"]: r["n"] for r in out.where(F.col("g") == "cold").collect()}
    assert cold == {2: 1, 1: 2}  # NULL order values come first


def test_number_rows_follows_the_order_globally(spark):
    df = spark.createDataFrame([(i, (i * 7919) % 1000) for i in range(1000)], "id int, k int")
    out = number_rows(df, ["k"], "n", start=11, partitions=5).collect()
    by_k = sorted(out, key=lambda r: r["k"])
    assert [r["n"] for r in by_k] == list(range(11, 1011))


def test_number_after_existing_or_from_one(spark):
    new = spark.createDataFrame([(3,), (1,), (2,)], "x int")
    existing = spark.createDataFrame([(5,), (9,)], "id long")
    empty = existing.limit(0)
    assert sorted((r["x"], r["id"]) for r in number_after(new, existing, "id", ["x"], "id").collect()) == \
        [(1, 10), (2, 11), (3, 12)]
    assert sorted(r["id"] for r in number_after(new, empty, "id", ["x"], "id").collect()) == [1, 2, 3]


def test_lookup_never_multiplies_or_drops(spark):
    df = spark.createDataFrame([(1,), (1,), (2,), (None,)], "k int")
    xwalk = spark.createDataFrame([(1, "a"), (1, "b"), (3, "c")], "key int, v string")
    out = lookup_default(df, xwalk, {"k": "key"}, {"v": "v"}, {"v": ""})
    assert sorted((r["k"] is None, r["v"]) for r in out.collect()) == [(False, ""), (False, "b"), (False, "b"),
                                                                       (True, "")]


def test_merges(spark):
    target = spark.createDataFrame([(1, Decimal("10")), (2, Decimal("5"))], "k int, q decimal(18,4)")
    deltas = spark.createDataFrame([(1, Decimal("2")), (1, Decimal("-1")), (3, Decimal("7"))], "k int, d decimal(18,4)")
    acc = {r["k"]: r["q2"] for r in merge_accumulate(target, deltas, ["k"], {"q2": ("q", "d")}).collect()}
    assert acc == {1: Decimal("11"), 2: Decimal("5")}
    more = spark.createDataFrame([(2, Decimal("9")), (4, Decimal("1"))], "k int, q decimal(18,4)")
    ins = merge_insert_missing(target, more, ["k"])
    assert sorted((r["k"], r["q"]) for r in ins.collect()) == [(1, Decimal("10")), (2, Decimal("5")), (4, Decimal("1"))]
    changes = spark.createDataFrame([(1, Decimal("3"), 1), (1, Decimal("4"), 2)], "k int, q decimal(18,4), seq int")
    last = {r["k"]: r["q"] for r in merge_last_wins(target, changes, ["k"], ["q"], [F.col("seq")]).collect()}
    assert last == {1: Decimal("4"), 2: Decimal("5")}


def test_quarantine_rules_and_uniqueness(spark):
    df = spark.createDataFrame([(1, 5), (1, 3), (2, None), (None, 1), (4, 0)], "k int, v int")
    good, bad = split_by_rules(df, [("null_value", F.col("v").isNull()), ("zero_value", F.col("v") == 0)])
    assert sorted(r["reason"] for r in bad.collect()) == ["null_value", "zero_value"]
    kept, dups = keep_unique(good, ["k"], [F.col("v").asc()])
    assert sorted((r["k"], r["v"]) for r in kept.collect()) == [(1, 3)]
    assert sorted(r["reason"] for r in dups.collect()) == ["duplicate_key", "null_key"]
    assert good.count() == kept.count() + dups.count()


def test_keep_unique_with_a_hot_key_copies_and_ties(spark):
    # Key 1 holds most rows, spread over many partitions; its best order value is tied
    # between two different rows and the winner also has exact copies.
    rows = [(1, i % 50 + 2, f"r{i}") for i in range(2000)]
    rows += [(1, 1, "b"), (1, 1, "a"), (1, 1, "a"), (1, 1, "a"), (2, 7, "x"), (None, 0, "n")]
    df = spark.createDataFrame(rows, "k int, v int, w string").repartition(16)
    kept, dups = keep_unique(df, ["k"], [F.col("v").asc()], null_reason=None)
    got = sorted(((r["k"], r["v"], r["w"]) for r in kept.collect()), key=str)
    assert got == sorted([(1, 1, "a"), (2, 7, "x"), (None, 0, "n")], key=str)
    rejected = dups.collect()
    assert len(rejected) == len(rows) - 3
    assert sum(1 for r in rejected if (r["k"], r["v"], r["w"]) == (1, 1, "a")) == 2
    assert {r["reason"] for r in rejected} == {"duplicate_key"}
    # The same rows are chosen however often the plan is evaluated.
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(map(tuple, kept.collect()), key=str)


def test_number_rows_splits_a_run_of_ties(spark):
    # Most rows tie on the whole order; they must still spread over several partitions.
    rows = [(1, 0, i) for i in range(4000)] + [(1, 1, 0), (2, 0, 0)]
    df = spark.createDataFrame(rows, "g int, o int, payload int")
    out = number_rows(df, ["o"], "n", within=["g"], partitions=8)
    ids = sorted(r["n"] for r in out.where(F.col("g") == 1).collect())
    assert ids == list(range(1, 4002))
    last = out.where((F.col("g") == 1) & (F.col("o") == 1)).collect()[0]["n"]
    assert last == 4001
    tied = df.where(F.col("o") == 0).repartitionByRange(
        8, F.col("g"), F.col("o"), F.xxhash64("g", "o", "payload"))
    assert tied.rdd.glom().map(len).filter(lambda n: n > 0).count() > 1
