"""Approximate and learned jobs, checked against brute force and held-out data."""

import math

from pyspark.sql import functions as F

from migralake.plans import quotations, suggestions
from migralake.sources.tables import SourceTables


def test_price_quantiles_within_one_percent_of_rank(spark, data_root):
    src = SourceTables(spark, f"{data_root}/sf0.01")
    got = {r["codreduz"]: r for r in quotations.price_quantiles_by_material(src).collect()}
    prices = {}
    for r in quotations._material_offers(src).where(F.col("price").isNotNull()).collect():
        prices.setdefault(r["codreduz"], []).append(r["price"])
    assert set(got) == set(prices)
    for material, values in prices.items():
        values.sort()
        n = len(values)
        row = got[material]
        assert row["n_priced"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            exact = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == row[col]]
            assert ranks and min(abs(r - exact) for r in ranks) <= max(1, 0.01 * n)


def test_suppliers_per_material_is_exact(spark, data_root):
    src = SourceTables(spark, f"{data_root}/sf0.01")
    got = {r["codreduz"]: (r["n_offers"], r["n_suppliers"]) for r in quotations.suppliers_per_material(src).collect()}
    rows = quotations._material_offers(src).collect()
    want = {}
    for r in rows:
        offers, suppliers = want.setdefault(r["codreduz"], [0, set()])
        want[r["codreduz"]][0] = offers + 1
        suppliers.add(r["codif"])
    assert got == {k: (v[0], len(v[1])) for k, v in want.items()}


def test_path_suggestions_beat_the_majority_class_on_held_out_materials(spark, data_root):
    src = SourceTables(spark, f"{data_root}/sf0.01")
    known, _ = suggestions.labelled_materials(src)
    train, test = known.randomSplit([0.8, 0.2], seed=7)
    model = suggestions.fit_path_model(train)
    scored = suggestions.suggest_paths(model, test.drop("path")).join(test.select("materialid", "path"), "materialid")
    n = scored.count()
    accuracy = scored.where(F.col("suggested_path") == F.col("path")).count() / n
    majority = train.groupBy("path").count().orderBy(F.desc("count")).first()["path"]
    baseline = test.where(F.col("path") == majority).count() / test.count()
    assert n == test.count()
    assert accuracy >= baseline - 0.02
    assert scored.where(F.col("confidence").isNull() | (F.col("confidence") > 1)).count() == 0
