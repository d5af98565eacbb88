"""migralake: Spark-native migration and analysis of municipal procurement and fixed-asset records.

The package turns a legacy relational extract (purchase requests, quotations, tenders,
proposals, materials, persons, fixed assets and their transfers and history) into the
target model of a newer system, and answers analytical questions over the same data.

Layout:

* ``sources``   -- reading source tables (Parquet, JDBC), writing targets (full reload,
                   slice reload, quarantine), session helpers.
* ``functions`` -- column expressions: padding, document numbers, code tables,
                   Brazilian amount parsing, name folding.
* ``operators`` -- schema-independent table operators: lookups, merges, gap-free
                   numbering, quarantine, deduplication.
* ``plans``     -- domain jobs built from the operators: catalogue, suppliers, quotations,
                   tenders, awards, fixed assets, analytics and whole-migration runs.
* ``streaming`` -- Structured Streaming versions of the incremental jobs.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
