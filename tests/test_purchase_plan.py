"""The demand forecast beats plain guesses and never looks ahead."""

import math
from decimal import Decimal

from migralake.plans import purchase_plan
from migralake.sources.tables import SourceTables

from .builders import sources


def error(rows, guess):
    return sum((math.log1p(guess(r)) - math.log1p(float(r.demand_2024))) ** 2 for r in rows)


def test_backtest_beats_repeating_the_year_before_and_expecting_nothing(spark, data_root):
    src = SourceTables(spark, f"{data_root}/sf0.01")
    before = {(r.ugid, r.codreduz): sum(float(y.quantity) for y in r.years if y.year == 2023) for r in purchase_plan.yearly_demand(src).collect()}
    rows = purchase_plan.annual_purchase_plan(src).collect()
    model = error(rows, lambda r: r.backtest_2024)
    assert len(rows) == len(before) > 1000
    assert model < error(rows, lambda r: before[r.ugid, r.codreduz]) and model < error(rows, lambda r: 0)
    assert all(r.backtest_2024 >= 0 and r.forecast_2025 >= 0 for r in rows)


def requested(quantities):
    """One request with one line per (material, year, quantity)."""
    lines = list(enumerate(quantities))
    return {"pedidocompra": [{"pedidocompraid": i, "pedidocompraversao": 1, "pedidocompraugid": 1, "pedidocompraano": y} for i, (_, y, _) in lines],
            "itemcompra": [{"itemcompraid": i, "itemcompraversao": 1, "itemcomprapedidoid": i, "itemcomprapedidoversao": 1, "itemcompramaterialid": m,
                            "itemcompraquantidade": Decimal(q)} for i, (m, _, q) in lines]}


def test_last_years_requests_do_not_change_its_backtest(spark):
    past = [(m, y, m * 10 + y % 3) for m in range(1, 9) for y in range(2019, 2024) if (m + y) % 4]
    plans = []
    for latest in (3, 900):
        rows = purchase_plan.annual_purchase_plan(sources(spark, **requested(past + [(m, 2024, latest * m) for m in range(1, 12)]))).collect()
        plans.append({r.codreduz: r.backtest_2024 for r in rows if r.codreduz < 9})
        assert len(rows) == 11
    assert plans[0] == plans[1] and len(plans[0]) == 8


def test_without_history_nothing_is_expected(spark):
    assert purchase_plan.annual_purchase_plan(sources(spark)).count() == 0
    [row] = purchase_plan.annual_purchase_plan(sources(spark, **requested([(1, 2024, -5)]))).collect()
    assert (row.n_years, row.demand_2024, row.backtest_2024) == (1, 0, 0.0) and row.forecast_2025 == 0


def test_request_lines_are_summed_up_once(spark):
    files = purchase_plan.annual_purchase_plan(sources(spark, **requested([(1, 2023, 5), (1, 2024, 6)]))).inputFiles()
    assert files and all("/yearly-demand-" in f for f in files)
