"""Material catalogue: groups, subgroups and the new ``group.subgroup.code`` material codes.

The legacy hierarchy stores a positional path ``GG``, ``GG.SS`` or ``GG.SS.CCC``.
The target keeps three-digit groups and subgroups and numbers materials inside each
path. Paths with more than 999 materials spill into derived subgroups (the overflow
rule below); spilled codes may collide, and collisions are flagged, not hidden.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.codes import MATERIAL_KIND, MATERIAL_KIND_OTHER, recode
from ..functions.text import cut, hidden_flag, pad_number
from ..operators.numbering import number_rows
from ..operators.quarantine import first_failing_rule
from ..sources.tables import SourceTables
from ..sources.targets import TargetStore


def group_code(path: Column) -> Column:
    """'0' + characters 1-2 of the hierarchy path."""
    return F.concat(F.lit("0"), F.substring(path, 1, 2))


def subgroup_code(path: Column) -> Column:
    """'0' + characters 4-5 of the hierarchy path ('0' alone for a group path)."""
    return F.concat(F.lit("0"), F.substring(path, 4, 2))


def overflow_codes(seq: Column, base_subgroup: Column) -> tuple[Column, Column]:
    """(subgroup, code) for the ``seq``-th material of a subgroup.

    n < 1,000 keeps the subgroup with code ``pad(n, 3)``; n < 10,000 moves to subgroup
    '9' + first digit of n + third character of the subgroup with the last three
    digits as code; larger n use the first two digits + that character, and the
    remaining digits as code.
    """
    digits = seq.cast("string")
    third = F.substring(base_subgroup, 3, 1)
    subgroup = (F.when(seq < 1000, base_subgroup)
                .when(seq < 10000, F.concat(F.lit("9"), F.substring(digits, 1, 1), third))
                .otherwise(F.concat(F.substring(digits, 1, 2), third)))
    code = (F.when(seq < 1000, pad_number(seq, 3))
            .when(seq < 10000, F.substring(digits, -3, 3))
            .otherwise(digits.substr(F.lit(3), F.length(digits))))
    return subgroup, code


def material_groups(hierarquia: DataFrame) -> DataFrame:
    """Level-1 hierarchy rows as material groups, all tenants, one row per source row."""
    return (hierarquia.where(F.col("hierarquianivel") == 1)
            .select(F.col("hierarquiaid").alias("grupo_ant"),
                    group_code(F.col("hierarquiaconcatniveis")).alias("grupo"),
                    cut("hierarquiadesc", 45).alias("nome"),
                    hidden_flag("hierarquiasituacao").alias("ocultar")))


def material_subgroups(hierarquia: DataFrame) -> DataFrame:
    """Every hierarchy row that is not a group (NULL level included) as a subgroup."""
    not_group = ~F.coalesce(F.col("hierarquianivel") == 1, F.lit(False))
    path = F.col("hierarquiaconcatniveis")
    return (hierarquia.where(not_group)
            .select(F.col("hierarquiaid").alias("hierarquia_ant"),
                    group_code(path).alias("grupo"),
                    subgroup_code(path).alias("subgrupo"),
                    cut("hierarquiadesc", 45).alias("nome"),
                    hidden_flag("hierarquiasituacao").alias("ocultar"),
                    F.coalesce(F.col("hierarquiasubgrupoid"), F.lit(0)).cast("long").alias("subgrupo_ant")))


def number_materials(material: DataFrame, hierarquia: DataFrame) -> DataFrame:
    """The new code of every material with a hierarchy row, without any of its texts.

    Materials are numbered inside each path by material id with the balanced
    numbering operator, because one path may hold most of the materials. Only ids
    and paths are sorted and written for it.
    """
    h = hierarquia.select("hierarquiaid", F.col("hierarquiaconcatniveis").alias("path"))
    m = material.select("materialid", "materialhierarquiaid")
    joined = m.join(h, m["materialhierarquiaid"] == h["hierarquiaid"], "inner").select("materialid", "path")
    numbered = number_rows(joined, ["materialid"], "n", within=["path"])
    base_sub = subgroup_code(F.col("path"))
    subgroup, code = overflow_codes(F.col("n"), base_sub)
    grupo = group_code(F.col("path"))
    return numbered.select(
        F.col("materialid").alias("codreduz"),
        F.col("path"),
        base_sub.alias("subgrupo_base"),
        F.concat(grupo, F.lit("."), subgroup, F.lit("."), code).alias("cadpro"),
        grupo.alias("grupo"),
        subgroup.alias("subgrupo"),
        code.alias("codigo"),
    )


CATALOG_COLUMNS = ["codreduz", "cadpro", "grupo", "subgrupo", "codigo", "disc1", "descr1",
                   "tipopro", "ocultar", "colisao"]


def with_collisions(codes: DataFrame) -> DataFrame:
    """Flag rows whose code is held by another row (grouped count joined back)."""
    shared = (codes.where(F.col("cadpro").isNotNull()).groupBy("cadpro")
              .agg(F.count(F.lit(1)).alias("__holders")))
    return (codes.join(shared, "cadpro", "left")
            .withColumn("colisao", F.coalesce(F.col("__holders") > 1, F.lit(False)))
            .drop("__holders"))


def material_codes(src: SourceTables) -> DataFrame:
    """The numbered materials, shared by everything that is built from one source."""
    return src.derived("material_codes", lambda: number_materials(src.material, src.hierarquia))


def catalog(src: SourceTables) -> DataFrame:
    """The catalogue, one row per material with a hierarchy row: its code beside its texts."""
    caract = F.col("materialcaract")
    texts = src.material.select(
        F.col("materialid").alias("codreduz"),
        F.col("materialdescricao").alias("disc1"),
        F.when(caract.isNull() | (caract == F.lit("")), F.col("materialconciddesc")).otherwise(caract).alias("descr1"),
        recode("materialtipo", MATERIAL_KIND, MATERIAL_KIND_OTHER).alias("tipopro"),
        hidden_flag("materialsituacao").alias("ocultar"))
    return with_collisions(material_codes(src)).join(texts, "codreduz").select(*CATALOG_COLUMNS)


def catalog_crosswalk(src: SourceTables) -> DataFrame:
    """Material id -> new code; one row per material by construction."""
    return material_codes(src).select("codreduz", "cadpro")


def overflow_subgroups(src: SourceTables) -> DataFrame:
    """Subgroups created by the overflow rule, named after the subgroup they spill from."""
    spilled = (material_codes(src).where(F.col("subgrupo") != F.col("subgrupo_base"))
               .select("grupo", "subgrupo", F.col("subgrupo_base").alias("subgrupo_origem")).distinct())
    names = (material_subgroups(src.hierarquia)
             .groupBy("grupo", "subgrupo")
             .agg(F.min_by("nome", "hierarquia_ant").alias("nome"))
             .withColumnRenamed("subgrupo", "subgrupo_origem"))
    return (spilled.join(names, ["grupo", "subgrupo_origem"], "left")
            .select("grupo", "subgrupo", "subgrupo_origem", "nome", F.lit("N").alias("ocultar")))


def code_collisions(src: SourceTables) -> DataFrame:
    """Codes held by two or more materials, with the materials and paths involved."""
    return (material_codes(src).where(F.col("cadpro").isNotNull())
            .groupBy("cadpro")
            .agg(F.count(F.lit(1)).alias("n_materials"),
                 F.min("codreduz").alias("first_codreduz"),
                 F.max("codreduz").alias("last_codreduz"),
                 F.countDistinct("path").alias("n_paths"))
            .where(F.col("n_materials") >= 2))


def code_lookup(src: SourceTables) -> DataFrame:
    """Every request line with its new material code ('' when none); row count preserved."""
    lines = src.itemcompra.select("itemcompraid", "itemcompraversao", "itemcompramaterialid")
    xwalk = catalog_crosswalk(src).withColumnRenamed("codreduz", "__mat")
    return (lines.join(xwalk, lines["itemcompramaterialid"] == xwalk["__mat"], "left")
            .select("itemcompraid", "itemcompraversao", "itemcompramaterialid",
                    F.coalesce(F.col("cadpro"), F.lit("")).alias("cadpro")))


QUARANTINE_REASONS = ("no_hierarchy", "no_description", "code_collision")


def material_rejects(src: SourceTables, loaded: DataFrame | None = None) -> DataFrame:
    """Materials the catalogue cannot load, with their first reason.

    ``loaded`` is the catalogue as written, when it has been; the collision flags are
    then read from it instead of numbering the materials again.
    """
    m = src.material.select("materialid", "materialhierarquiaid", "materialdescricao")
    h = src.hierarquia.select(F.col("hierarquiaid").alias("__h"))
    cat = (loaded if loaded is not None else with_collisions(material_codes(src))).select(F.col("codreduz").alias("__c"), "colisao")
    tagged = (m.join(h, m["materialhierarquiaid"] == h["__h"], "left")
              .join(cat, m["materialid"] == cat["__c"], "left"))
    desc = F.col("materialdescricao")
    reason = first_failing_rule([
        ("no_hierarchy", F.col("__h").isNull()),
        ("no_description", desc.isNull() | (F.trim(desc) == F.lit(""))),
        ("code_collision", F.col("colisao")),
    ])
    return (tagged.select(F.col("materialid").alias("codreduz"), reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


# ---------------------------------------------------------------- loads and queries

def load_catalog(src: SourceTables, store: TargetStore) -> DataFrame:
    """Full reload of the group, subgroup and catalogue targets and the material quarantine.

    Each target is replaced by a new version, so any number of reruns leaves the
    same state; the catalogue is returned as read back from its target.
    """
    store.replace("material_groups", material_groups(src.hierarquia))
    store.replace("material_subgroups", material_subgroups(src.hierarquia))
    loaded = store.replace("material_catalog", catalog(src))
    store.replace("material_quarantine", material_rejects(src, loaded))
    return loaded


def run_material_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    groups = material_groups(SourceTables(spark, source_dir).hierarquia)
    return TargetStore.for_source(spark, source_dir).replace("material_groups", groups)


def run_material_subgroups(spark: SparkSession, source_dir: str) -> DataFrame:
    return material_subgroups(SourceTables(spark, source_dir).hierarquia)


def run_material_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    src, store = SourceTables(spark, source_dir), TargetStore.for_source(spark, source_dir)
    loaded = store.replace("material_catalog", catalog(src))
    store.replace("material_quarantine", material_rejects(src, loaded))
    return loaded


def run_catalog_full_reload(spark: SparkSession, source_dir: str) -> DataFrame:
    return load_catalog(SourceTables(spark, source_dir), TargetStore.for_source(spark, source_dir)).select("codreduz", "cadpro")


def run_catalog_overflow_subgroups(spark: SparkSession, source_dir: str) -> DataFrame:
    return overflow_subgroups(SourceTables(spark, source_dir))


def run_catalog_code_collisions(spark: SparkSession, source_dir: str) -> DataFrame:
    return code_collisions(SourceTables(spark, source_dir))


def run_material_code_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    return code_lookup(SourceTables(spark, source_dir))


def run_material_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    src, store = SourceTables(spark, source_dir), TargetStore.for_source(spark, source_dir)
    loaded = store.replace("material_catalog", catalog(src))
    return store.replace("material_quarantine", material_rejects(src, loaded))
