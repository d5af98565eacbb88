"""Similar material descriptions, against comparing every pair."""

import random
import re
import unicodedata

from migralake.plans import duplicates
from migralake.plans.duplicates import material_duplicates

from .builders import sources


def grouped(spark, names, **tables):
    src = sources(spark, material=[{"materialid": i, "materialdescricao": n} for i, n in names.items()], **tables)
    return {r.codreduz: (r.keep_id, r.group_size, r.n_lines) for r in material_duplicates(src).collect()}


def every_pair(names):
    bare = lambda n: "".join(c for c in unicodedata.normalize("NFD", n or "") if not unicodedata.combining(c)).lower()
    words = {i: set(re.findall(r"[^\W_]+", bare(n))) for i, n in names.items()}
    keep = {i: i for i, w in words.items() if w}
    for _ in keep:
        for a in keep:
            for b in keep:
                if 4 * len(words[a] & words[b]) >= 3 * len(words[a] | words[b]):
                    keep[a] = keep[b] = min(keep[a], keep[b])
    sizes = {k: list(keep.values()).count(k) for k in keep.values()}
    return {i: (k, sizes[k], 0) for i, k in keep.items() if sizes[k] > 1}


def test_order_accents_and_repeats_do_not_matter(spark):
    names = {4: "Caneta azul 5L", 2: "AZUL, caneta - 5l", 3: "canéta azul 5L caixa caixa", 5: None, 6: " - ", 7: "", 8: "--", 9: "lápis"}
    lines = [{"itemcompraid": i, "itemcompraversao": v, "itemcompramaterialid": 4} for i, v in ((1, 1), (1, 2), (2, 1))]
    assert grouped(spark, names, itemcompra=lines) == {2: (2, 3, 0), 3: (2, 3, 0), 4: (2, 3, 2)}


def test_groups_match_comparing_every_pair(spark):
    r = random.Random(6)
    names = {i: " ".join(r.sample("abcdefghij", r.randint(3, 7))) for i in range(1, 60)}
    names |= {100 + i: " ".join(f"w{k}" for k in range(i, i + 8)) for i in range(12)}  # a chain: only neighbours are alike
    expected = every_pair(names)
    assert grouped(spark, names) == expected and expected[111] == (100, 12, 0)


def test_longer_descriptions_match_comparing_every_pair(spark):
    r, names = random.Random(7), {}
    for i in range(0, 240, 4):
        words = [f"w{k}" for k in r.sample(range(90), r.choice((9, 12, 15, 20, 26, 31, 33, 40)))]
        for j in range(4):  # variants with some words left out and others added
            names[i + j] = " ".join(r.sample(words, len(words) - r.randint(0, len(words) // 6)) + [f"x{r.randint(0, 40)}" for _ in range(r.randint(0, len(words) // 8))])
    expected = every_pair(names)
    assert len(expected) > 100 and grouped(spark, names) == expected


def test_many_variants_of_one_description_take_few_links(spark):
    sets = spark.range(300).selectExpr("id", "7 as n", "array(concat('no', id), 'a', 'b', 'c', 'd', 'e', 'f') as words")
    assert duplicates._links(sets).count() == 299
