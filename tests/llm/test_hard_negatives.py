import itertools

import numpy as np
import pytest

from migralake.llm import hard_negatives
from migralake.llm.hard_negatives import bounds, hilbert_keys, labelled_vectors, mine_hard_negatives


def table(spark, rows):
    return spark.createDataFrame([(i, k, v, "x") for i, k, v in rows], "vec_id long, label int, embedding array<float>, score string")


def brute_force(ids, labels, vectors, anchors):
    out = []
    for a in np.flatnonzero(np.isin(ids, anchors)):
        score = vectors @ vectors[a]
        order = np.lexsort((ids, -score))
        positives = [i for i in order if labels[i] == labels[a] and i != a][:5]
        for p in positives:
            rest = [i for i in order if labels[i] != labels[a] and 50 * score[p] <= 100 * score[i] <= 95 * score[p]][:3]
            out += [(ids[a], ids[p], r, ids[i], score[p], score[i]) for r, i in enumerate(rest, 1)]
    return sorted(map(tuple, np.array(out).reshape(-1, 6).tolist()))


def mined(rows, anchors):
    return sorted(tuple(map(float, r)) for r in mine_hard_negatives(rows, rows.where(rows.vec_id.isin(anchors))).collect())


@pytest.mark.parametrize("block, page", [(7, 3), (64, 4096)])
def test_matches_brute_force(spark, monkeypatch, block, page):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", block)
    monkeypatch.setattr(hard_negatives, "SET_ROWS", 5)
    monkeypatch.setattr(hard_negatives, "PAGE_BLOCKS", page)
    rng = np.random.default_rng(5)
    vectors = np.floor(rng.standard_normal((400, 6)) * 20) + np.repeat(rng.integers(-30, 30, (8, 6)), 50, axis=0)
    labels = np.where(np.arange(400) < 130, 0, rng.integers(0, 4, 400))
    vectors[200:260] = vectors[200]
    labels[399] = 9
    anchors = list(range(0, 400, 21)) + [200, 399]
    rows = labelled_vectors(table(spark, [(i, int(k), v.tolist()) for i, (k, v) in enumerate(zip(labels, vectors, strict=True))]))
    assert mined(rows, anchors) == brute_force(np.arange(400), labels, vectors, anchors)


def test_odd_rows_take_no_part(spark):
    good = [(0, 1, [10.0, 0.0]), (1, 1, [10.0, 1.0]), (2, 2, [8.0, 0.0]), (3, 2, [8.0, 5.0]), (4, 2, [1.0, 1.0])]
    odd = [(5, None, [9.0, 0.0]), (6, 2, None), (7, 2, [float("nan"), 0.0]), (8, 2, [None, 9.0]), (9, 2, [9.0]), (10, 2, []), (None, 2, [9.0, 0.0]), (11, 2, [float("inf"), 1.0])]
    rows = labelled_vectors(table(spark, good + odd))
    assert rows.count() == 5 and mined(rows, [0]) == [(0, 1, 1, 2, 100, 80), (0, 1, 2, 3, 100, 80)]
    assert mined(labelled_vectors(table(spark, [])), [0]) == mined(rows, [99]) == mined(rows.where("label = 1"), [0]) == []


def test_bounds_hold_for_every_vector_of_a_block():
    rng = np.random.default_rng(6)
    block, anchors = rng.standard_normal((50, 8)), rng.standard_normal((20, 8))
    low, high = bounds(anchors, block.min(0)[None], block.max(0)[None])
    assert (low <= anchors @ block.T).all() and (anchors @ block.T <= high).all()


@pytest.mark.parametrize("bits, dims", [(3, 2), (2, 3), (2, 4), (1, 5)])
def test_neighbours_on_the_curve_are_neighbours_in_space(bits, dims):
    cells = np.array(list(itertools.product(range(1 << bits), repeat=dims)))
    keys = [k.tobytes() for k in hilbert_keys(cells, bits)]
    assert len(set(keys)) == len(cells)
    path = cells[sorted(range(len(cells)), key=keys.__getitem__)]
    assert (np.abs(np.diff(path, axis=0)).sum(1) == 1).all()
