"""Forecast of next year's demand per tenant and material, with a backtest of the same method."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.session import stored
from ..sources.tables import SourceTables
from .quotations import material_demand_by_year

LAST_YEAR = 2024
LAGS = (1, 2, 3)
PAIR = ["ugid", "codreduz"]
FEATURES = [*[f"lag_{n}" for n in LAGS], "usual", "regular", "is_new"]


def yearly_demand(src: SourceTables, last_year: int = LAST_YEAR) -> DataFrame:
    """One row per tenant and material with its demand by year, up to ``last_year``; negative demand counts as 0."""
    known = " and ".join(f"{c} is not null" for c in [*PAIR, "year"])
    demand = material_demand_by_year(src).where(known).where(F.col("year") <= last_year)
    quantity = F.greatest(F.col("quantity"), F.lit(0)).cast("decimal(38,4)")
    return demand.groupBy(*PAIR).agg(F.sort_array(F.collect_list(F.struct(F.col("year").cast("int").alias("year"), quantity.alias("quantity")))).alias("years"))


def _log_of(year: Column) -> Column:
    """Log demand of one year, 0 for a year without a row."""
    return F.aggregate(F.filter("years", lambda y: y["year"] == year), F.lit(0.0), lambda s, y: s + F.log1p(y["quantity"].cast("double")))


def with_features(pairs: DataFrame) -> DataFrame:
    """What is known of each pair before the year ``target``: recent years, the usual year, and how regular demand is."""
    target = F.col("target")
    past = pairs.withColumn("past", F.filter("years", lambda y: y["year"] < target)).withColumn("n", F.size("past"))
    span = F.greatest(target - F.get("past", F.lit(0))["year"], F.lit(1)).cast("double")
    total = F.aggregate("past", F.lit(0.0), lambda s, y: s + F.log1p(y["quantity"].cast("double")))
    seen = F.col("n") > 0
    return past.select(
        *pairs.columns, *[_log_of(target - n).alias(f"lag_{n}") for n in LAGS], F.when(seen, total / span).otherwise(0.0).alias("usual"),
        F.when(seen, F.col("n") / span).otherwise(0.0).alias("regular"), F.when(seen, 0.0).otherwise(1.0).alias("is_new"))


def forecast(pairs: DataFrame, year: int, name: str) -> DataFrame:
    """``pairs`` with the demand expected in ``year``, learned only from the years before it.

    A linear model of log demand is fitted on every earlier year, each predicted from
    the years before that one. The fit is one pass over sums, so it takes all pairs.
    With no earlier demand at all, 0 is expected.
    """
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features")
    before = pairs.withColumn("years", F.filter("years", lambda y: y["year"] < year)).where(F.size("years") > 0)
    first = before.agg(F.min(F.get("years", F.lit(0))["year"]).alias("first")).first()["first"]
    if first is None:
        return pairs.withColumn(name, F.lit(0.0))
    # A pair takes part from its own first year on; the table's first year has nothing before it.
    own_first = F.greatest(F.get("years", F.lit(0))["year"], F.lit(min(first + 1, year - 1)))
    lessons = with_features(before.withColumn("target", F.explode(F.sequence(own_first, F.lit(year - 1))))).withColumn("label", _log_of(F.col("target")))
    model = LinearRegression(regParam=1e-3, solver="normal", predictionCol="expected").fit(rows.transform(lessons))
    expected = model.transform(rows.transform(with_features(pairs.withColumn("target", F.lit(year)))))
    return expected.select(*pairs.columns, F.greatest(F.expm1("expected"), F.lit(0.0)).alias(name))


def annual_purchase_plan(src: SourceTables) -> DataFrame:
    """Expected demand of the year after the last one, and what the same method would have said a year ago."""
    # Each fit and forecast reads the pairs again, so the request lines behind them are summed up once.
    pairs = stored(yearly_demand(src), "yearly-demand")
    latest = F.aggregate(F.filter("years", lambda y: y["year"] == LAST_YEAR), F.lit(0).cast("decimal(38,4)"), lambda s, y: y["quantity"])
    return forecast(forecast(pairs, LAST_YEAR, "backtest_2024"), LAST_YEAR + 1, "forecast_2025").select(
        *PAIR, F.size("years").cast("long").alias("n_years"), latest.alias("demand_2024"), "backtest_2024", "forecast_2025")


def run_annual_purchase_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    return annual_purchase_plan(SourceTables(spark, source_dir))
