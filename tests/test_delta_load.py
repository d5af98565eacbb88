"""Applying a later extract's changes to stored targets."""

from collections import Counter

from migralake.plans.delta import LOAD, apply_changes
from migralake.sources.targets import TargetStore

SCHEMA = "id long, name string"


def rows(df, *columns):
    return Counter(tuple(r) for r in df.select(*columns).collect())


def test_only_differences_are_applied_and_rows_keep_their_load(spark, scratch_dir):
    store = TargetStore(spark, f"{scratch_dir}/t")
    frame = lambda data: spark.createDataFrame(data, SCHEMA)
    store.replace("t", frame([(1, "a"), (1, "a"), (1, "a"), (2, None), (None, None), (3, "c")]))

    # Only new rows: the first load's folder stays part of the table.
    first = store._parts("t")
    after = [(1, "a"), (1, "a"), (1, "a"), (2, None), (None, None), (3, "c"), (4, "d"), (4, "d")]
    assert rows(apply_changes(store, "t", frame(after), "second"), "id", "n_before", "n_after") == {(4, 0, 2): 1}
    assert store._parts("t")[:1] == first
    assert rows(store.read("t"), "id", LOAD) == {(1, None): 3, (2, None): 1, (None, None): 1, (3, None): 1, (4, "second"): 2}

    # One copy fewer, one row gone, one changed; NULL rows are found again.
    after = [(1, "a"), (1, "a"), (2, None), (None, None), (3, "C"), (4, "d"), (4, "d")]
    apply_changes(store, "t", frame(after), "third")
    assert rows(store.read("t"), "id", "name") == Counter(after)
    assert rows(store.read("t"), "id", LOAD) == {(1, None): 2, (2, None): 1, (None, None): 1, (3, "third"): 1, (4, "second"): 2}

    parts = store._parts("t")
    assert apply_changes(store, "t", frame(after), "fourth").count() == 0 and store._parts("t") == parts
    apply_changes(store, "t", frame([]), "fifth")
    assert store.read("t").count() == 0
