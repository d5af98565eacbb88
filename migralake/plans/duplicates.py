"""Materials that were registered more than once under similar descriptions."""

from __future__ import annotations

from itertools import combinations
from math import comb

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import plain_letters
from ..operators.groups import linked_groups
from ..sources.session import stored
from ..sources.tables import SourceTables


# Descriptions of more distinct words are matched by one rare word instead of by combinations.
LONGEST = 32
# Word sets of two sizes are matched by all they can share if that takes so many combinations at most,
# and by combinations of fewer, rare words otherwise.
WHOLE, PARTIAL = 66, 16


def _combinations(n: int, m: int) -> tuple[bool, list[tuple[int, ...]]] | None:
    """Which words of a set of ``n``, rarest first, a similar set of ``m`` may share; None if no two can be similar.

    Similar sets share ``need`` words or more. Of the ``k + n - need`` rarest words of one
    set, ``k`` are then among those of the other, for each ``k`` up to ``need``. With
    ``k = need`` every match is similar, which the first value tells.
    """
    need = -(-3 * (n + m) // 7)
    if need > min(n, m) or need == n == m:
        return None
    spare = max(n, m) - need
    whole = comb(max(n, m), spare) <= WHOLE
    k = need if whole else max((k for k in range(1, need + 1) if comb(k + spare, k) <= PARTIAL), default=1)
    return whole, list(combinations(range(1, k + n - need + 1), k))


def _links(sets: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` that join all word sets with at least 3/4 of the words that one or both have in common.

    ``sets`` holds ``id``, ``n`` and the distinct ``words``, rarest first. Any number of
    sets that share enough words are linked to the smallest id among them, not to each other.
    """
    spark = sets.sparkSession
    found = [(n, m, *c) for n in range(1, LONGEST + 1) for m in range(1, LONGEST + 1) if (c := _combinations(n, m))]
    table = spark.createDataFrame([(n, m, whole, [list(c) for c in chosen]) for n, m, whole, chosen in found],
                                  "n int, m int, whole boolean, chosen array<array<int>>")
    shared = F.transform("places", lambda i: F.get("words", i - 1))
    sizes = [F.least("n", "m"), F.greatest("n", "m")]
    keys = (sets.join(F.broadcast(table), "n").select("id", "n", "m", "whole", "words", F.explode("chosen").alias("places"))
            .select("id", "n", "m", "whole", F.xxhash64(*sizes, shared).alias("key"), F.xxhash64(shared, *sizes).alias("check")))

    whole = keys.where("whole").select("key", "check", "id", "n", "m")
    # Sets of different sizes are only known to be similar to those of the other size.
    heads = (whole.groupBy("key", "check").agg(F.min("id").alias("a"), F.max("id").alias("last"), F.min("n").alias("low"), F.max("n").alias("high"), F.min("m").alias("m"))
             .where("a < last and (low < high or low = m)").select("key", "check", "a"))
    sure = whole.join(heads, ["key", "check"]).where("a < id").select("a", F.col("id").alias("b"))

    n = F.col("n")
    long = sets.where(4 * n > 3 * LONGEST).select("id", "n", F.explode(F.slice("words", F.lit(1), n - F.ceil(n * 3 / 4).cast("int") + 1)).alias("word"))
    # Combinations name the size they look for; single words look for every size near their own.
    maybe = keys.where("not whole").select("key", "id", "n", "m").union(long.select(F.xxhash64("word"), "id", "n", F.lit(None).cast("int")))
    other = maybe.select("key", F.col("id").alias("b"), n.alias("other_n"), F.col("m").alias("other_m"))
    fits = "a < b and (n = other_m and m = other_n or m is null and other_m is null and 4 * n >= 3 * other_n and 4 * other_n >= 3 * n)"
    pairs = maybe.withColumnRenamed("id", "a").join(other, "key").where(fits).select("a", "b").distinct()
    side = lambda name: sets.select(F.col("id").alias(name), F.col("words").alias(f"words_{name}"))
    common = F.size(F.array_intersect("words_a", "words_b"))
    checked = pairs.join(side("a"), "a").join(side("b"), "b").where(common * 4 >= (F.size("words_a") + F.size("words_b") - common) * 3)
    return sure.union(checked.select("a", "b"))


def _rarest_first(described: DataFrame) -> DataFrame:
    """``id``, number ``n`` of words and ``words`` of each set, in the order of how many sets hold them."""
    words = described.select("id", F.explode("words").alias("word"))
    ranked = words.join(words.groupBy("word").agg(F.count(F.lit(1)).alias("uses")), "word").groupBy("id").agg(
        F.sort_array(F.collect_list(F.struct("uses", "word"))).alias("ranked"))
    return ranked.select("id", F.size("ranked").alias("n"), F.col("ranked.word").alias("words"))


def material_duplicates(src: SourceTables) -> DataFrame:
    """One row per material in a group of two or more, with the id to keep and its request lines.

    Case, accents, punctuation, word order and repeated words make no difference.
    Materials without any word are left out. Equal descriptions are compared once.
    """
    words = F.array_sort(F.array_distinct(F.filter(F.split(plain_letters("materialdescricao"), r"[^\p{L}\p{Nd}]+"), lambda w: w != "")))
    materials = stored(src.material.select(F.col("materialid").alias("codreduz"), words.alias("words")).where("size(words) > 0"), "described")
    described = stored(materials.groupBy("words").agg(F.min("codreduz").alias("id")), "word-sets")
    groups = linked_groups(_links(stored(_rarest_first(described), "ranked-words")))
    members = (materials.join(described, "words").join(groups, "id", "left")
               .select("codreduz", F.coalesce("keep_id", "id").alias("keep_id")))
    sizes = members.groupBy("keep_id").agg(F.count(F.lit(1)).alias("group_size")).where("group_size > 1")
    lines = src.itemcompra.groupBy(F.col("itemcompramaterialid").alias("codreduz")).agg(F.countDistinct("itemcompraid").alias("n_lines"))
    return members.join(sizes, "keep_id").join(lines, "codreduz", "left").select(
        "codreduz", "keep_id", "group_size", F.coalesce("n_lines", F.lit(0)).alias("n_lines"))


def run_material_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    return material_duplicates(SourceTables(spark, source_dir))
