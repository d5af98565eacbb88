"""Small made-up documents for the tests of the text operators."""

from __future__ import annotations

import random


def documents(spark, texts, ids=None, **extra):
    """A document table from plain texts, with further columns of one value each."""
    from pyspark.sql import functions as F

    ids = range(len(texts)) if ids is None else ids
    df = spark.createDataFrame([(i, t) for i, t in zip(ids, texts, strict=True)], "doc_id long, text string")
    return df.withColumns({k: F.lit(v) for k, v in extra.items()}) if extra else df


def odd_texts(seed: int = 1, n: int = 60, words: int = 60) -> list[str | None]:
    """Random texts with copies, near copies, shared passages, repeated lines, blanks, nulls and other scripts."""
    rnd = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(150)] + ["É", "straße", "漢字", "a b", "-"]
    text = lambda k: " ".join(rnd.choice(vocabulary) for _ in range(k))
    shared = text(25)
    out: list[str | None] = []
    for i in range(n):
        t = text(rnd.randrange(1, words))
        if i % 5 == 1:
            t = f"{t}\n{shared}\t{text(5)}"
        if i % 7 == 2 and out[-1]:
            t = out[-1]
        if i % 7 == 4 and out[-1]:
            t = out[-1] + " more"
        if i % 11 == 6:
            t = "same line again \n" * rnd.randrange(2, 40)
        out.append(t)
    return [*out, None, "", " \n ", "w1", shared, shared, "w1 " * 4000]
