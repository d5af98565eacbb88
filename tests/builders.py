"""Small source tables built inside tests, with every declared column (unset ones NULL)."""

from __future__ import annotations

from migralake.sources.schemas import SOURCE_SCHEMAS
from migralake.sources.tables import SourceTables


def table(spark, name: str, rows: list[dict]):
    schema = SOURCE_SCHEMAS[name]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def sources(spark, **tables: list[dict]) -> SourceTables:
    frames = {name: table(spark, name, tables.get(name, [])) for name in SOURCE_SCHEMAS}
    return SourceTables(spark, frames=frames)
