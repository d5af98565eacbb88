"""Code tables of the target model, as native ``CASE`` expressions.

Each mapping is data: the dictionaries below are the target system's code values,
kept in natural order. ``recode`` turns one into a ``when`` chain so the lookup
stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tender modality: legacy modality id -> target modality code.
MODALITY_BY_ID = {
    670: "IN01",
    671: "DI01",
    672: "CC02",
    673: "TOM3",
    674: "CON4",
    675: "CON4",
    676: "PE01",
    677: "PP01",
    678: "DI01",
    679: "LEIL",
    680: "CS01",
    681: "DI01",
}

# Tender modality code -> modality number.
MODALITY_NUMBER = {
    "DI01": 1,
    "CC02": 2,
    "TOM3": 3,
    "CON4": 4,
    "IN01": 5,
    "LEIL": 6,
    "CS01": 7,
    "PP01": 8,
    "PE01": 9,
}

# Tender situation -> status class `comp` (3 = concluded, the only class released for purchase).
TENDER_STATUS_CLASS = {
    2: 1,
    3: 3, 8: 3, 10: 3, 11: 3, 13: 3, 14: 3, 16: 3,
    5: 4, 6: 4,
    12: 5,
    4: 6,
    7: 7,
    9: 8,
}

# Asset acquisition operation -> origin letter.
ASSET_ORIGIN = {1: "C", 2: "D", 3: "P", 4: "O", 5: "I", 6: "I", 7: "F", 8: "I"}

# Asset situation code -> label.
ASSET_CONDITION_LABEL = {1: "Novo", 2: "Bom", 3: "Ruim", 4: "Péssimo"}

# Asset nature -> asset group label; any other nature is general.
ASSET_GROUP_LABEL = {1: "Móveis", 2: "Imóveis", 3: "Intangível"}
ASSET_GROUP_OTHER = "Geral"

# Material type -> product kind: 2 service, 1 consumable, any other permanent.
MATERIAL_KIND = {2: "S", 1: "C"}
MATERIAL_KIND_OTHER = "P"

# Movement kinds of the asset ledger with their target labels, and their rank when
# resequencing on one date.
MOVEMENT_KINDS = {"A": "AQUISIÇÃO", "B": "BAIXA", "T": "TRANSFERÊNCIA", "R": "PR. CONTÁBIL", "P": "TRANS. PLANO"}
MOVEMENT_RANK = {"A": 1, "T": 2, "R": 3, "B": 5}
MOVEMENT_RANK_OTHER = 4

# The one adjustment type that revaluation events belong to: code and label.
ADJUSTMENT_TYPE_CODE = 1
ADJUSTMENT_TYPE_LABEL = "REAVALIAÇÃO (ANTES DO CORTE)"

# Tenant digit in legacy codes -> tenant, where the two differ.
TENANT_BY_DIGIT = {1: 3, 3: 4}

# Stock document kind -> target kind: in, out, return in, return out.
STOCK_DOCUMENT_KIND = {2: "E", 3: "S", 8: "DE", 9: "DS"}

# Account that receives revaluation events.
REVALUATION_ACCOUNT = 237110301

# Placeholder supplier name.
PLACEHOLDER_SUPPLIER_NAME = "CONVERSÃO"


def recode(col: Column | str, mapping: dict, default=None) -> Column:
    """Many-to-one translation of ``col`` through ``mapping``; ``default`` otherwise.

    Keys sharing one value collapse into a single ``isin`` branch.
    """
    c = F.col(col) if isinstance(col, str) else col
    by_value: dict = {}
    for key, value in mapping.items():
        by_value.setdefault(value, []).append(key)
    expr = None
    for value, keys in by_value.items():
        cond = c.isin(keys) if len(keys) > 1 else (c == F.lit(keys[0]))
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    fallback = F.lit(default)
    return fallback if expr is None else expr.otherwise(fallback)
