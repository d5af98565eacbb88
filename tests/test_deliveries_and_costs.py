"""Deliveries against orders, stock at average cost, price audits and year-end inventories, on inputs made up for the tests."""

import datetime
import random
from collections import defaultdict
from decimal import Decimal as D

import pytest

from migralake.plans import deliveries, inventory, prices, valuation

from .builders import sources


def day(n):
    return n and datetime.date(2024, 3, n)


def order(id, date, tenant=1, supplier=7):
    return {"registro": "autorizacaofornecimento", "registroid": id, "autfordataemissao": day(date), "autforugid": tenant, "autforfornecedorid": supplier}


def order_line(id, item, quantity, request_line=1):
    return {"registro": "autorizacaofornecimentoitem", "registroid": id, "registroitem": item, "autforitemcompraid": request_line,
            "autforitemqtdeaut": None if quantity is None else D(quantity)}


def stock_document(id, date, kind=2, tenant=1, supplier=7):
    return {"registro": "movdoc", "registroid": id, "movdoctipodoc": kind, "movdocdata": day(date), "movdocgestoraid": tenant, "movdocfornecedorid": supplier}


def stock_line(id, item, quantity, price="1", material=5, warehouse=3):
    return {"registro": "movdocitem", "registroid": id, "registroitem": item, "movdocitemmaterialid": material, "movdocitemalmoxarifadoid": warehouse,
            "movdocitemqtde": None if quantity is None else D(quantity), "movdocitemvalorunitario": None if price is None else D(price)}


MATERIALS = [{"itemcompraid": 1, "itemcompraversao": 1, "itemcompramaterialid": 5}, {"itemcompraid": 2, "itemcompraversao": 1, "itemcompramaterialid": 6},
             {"itemcompraid": 3, "itemcompraversao": 1}]


def received(src):
    return {(r.id_cadped, r.item): (r.received, r.open, r.first_delivery, r.completed) for r in deliveries.order_deliveries(src).collect()}


def test_delivery_never_reaches_an_order_that_came_later(spark):
    src = sources(spark, itemcompra=MATERIALS, documento=[order(1, 1), order(2, 3), stock_document(10, 2), stock_document(11, 4)],
                  documentoitem=[order_line(1, 1, 10), order_line(2, 1, 5), stock_line(10, 1, 4), stock_line(11, 1, 8)])
    assert received(src) == {(1, 1): (D(10), D(0), day(2), day(4)), (2, 1): (D(2), D(3), day(4), None)}


def filled_one_by_one(documents, items):
    """Every delivery in turn walks over the open lines."""
    heads = {d["registroid"]: d for d in documents}
    material = {m["itemcompraid"]: m.get("itemcompramaterialid") for m in MATERIALS}
    lines, arrivals = [], []
    for i in items:
        d = heads[i["registroid"]]
        if i["registro"] == "movdocitem":
            quantity = D(1) if i["movdocitemqtde"] == 0 else i["movdocitemqtde"]
            if d["movdocdata"] and d["movdoctipodoc"] == 2:
                arrivals.append((d["movdocdata"], (d["movdocgestoraid"], d["movdocfornecedorid"], i["movdocitemmaterialid"]), max(quantity or D(0), D(0))))
        else:
            lines.append({"key": (d["autforugid"], d["autforfornecedorid"], material[i["autforitemcompraid"]]), "date": d["autfordataemissao"],
                          "id": (i["registroid"], i["registroitem"]), "want": max(i["autforitemqtdeaut"] or D(0), D(0)), "got": D(0), "first": None, "last": None})
    lines.sort(key=lambda x: (x["date"] or datetime.date.min, x["id"]))
    for date, key, left in sorted(arrivals, key=lambda a: a[0]):
        for x in lines:
            take = min(left, x["want"] - x["got"])
            if x["key"] == key and None not in key and (x["date"] is None or x["date"] <= date) and take > 0:
                x["got"], left, x["first"] = x["got"] + take, left - take, x["first"] or date
                if x["got"] == x["want"]:
                    x["last"] = date
    return {x["id"]: (x["got"], x["want"] - x["got"], x["first"], x["last"]) for x in lines}


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_running_totals_fill_orders_as_one_by_one(spark, seed):
    r = random.Random(seed)
    dates, suppliers = [None, *range(1, 13)], [7, 7, 7, 8, None]
    documents = [order(i, r.choice(dates), supplier=r.choice(suppliers)) for i in range(50)]
    documents += [stock_document(i, r.choice(dates), kind=r.choice([2, 2, 2, 3, 8]), supplier=r.choice(suppliers)) for i in range(100, 150)]
    items = [order_line(i, k, r.choice([None, -2, 0, 1, 5, 9]), r.choice([1, 1, 2, 3])) for i in range(50) for k in range(3)]
    items += [stock_line(i, k, r.choice([None, -2, 0, 1, 5, 9]), material=r.choice([5, 5, 6, None])) for i in range(100, 150) for k in range(3)]
    expected = filled_one_by_one(documents, items)
    assert received(sources(spark, itemcompra=MATERIALS, documento=documents, documentoitem=items)) == expected
    assert any(got and rest for got, rest, _, _ in expected.values())


def costs(src):
    return {(r.id_requi, r.item): (r.balance, r.average_cost, r.issue_value) for r in valuation.average_cost(src).collect()}


def test_two_receipts_and_an_issue(spark):
    src = sources(spark, documento=[stock_document(1, 1), stock_document(2, 2), stock_document(3, 3, kind=3)],
                  documentoitem=[stock_line(1, 1, 10, "2"), stock_line(2, 1, 10, "4"), stock_line(3, 1, 5, "9")])
    assert costs(src) == {(1, 1): (D(10), 2.0, None), (2, 1): (D(20), 3.0, None), (3, 1): (D(15), 3.0, 15.0)}


def test_average_cost_matches_a_plain_loop(spark):
    # One material of one warehouse has most lines; balances fall below zero and rise again.
    r = random.Random(4)
    documents = [stock_document(i, r.choice([None, *range(1, 9)]), kind=r.choice([2, 2, 3, 8, 7])) for i in range(120)]
    items = [stock_line(i, k, r.choice([None, 0, 1, 3, 10, -1]), r.choice([None, "0", "2.5", "7"]), material=r.choice([5, 5, 5, 6, None]), warehouse=r.choice([3, 3, None]))
             for i in range(120) for k in range(6)]
    heads, groups, expected = {d["registroid"]: d for d in documents}, defaultdict(list), {}
    for i in items:
        groups[i["movdocitemmaterialid"], i["movdocitemalmoxarifadoid"]].append(i)
    for lines in groups.values():
        balance, average = D(0), None
        for i in sorted(lines, key=lambda i: (heads[i["registroid"]]["movdocdata"] or datetime.date.min, i["registroid"], i["registroitem"])):
            quantity, price, issued = i["movdocitemqtde"], i["movdocitemvalorunitario"], None
            quantity = D(1) if quantity == 0 else quantity
            if heads[i["registroid"]]["movdoctipodoc"] in (2, 8):
                if quantity and quantity > 0 and price is not None:
                    fresh = balance <= 0 or average is None
                    average = float(price) if fresh else (float(balance) * average + float(quantity * price)) / float(balance + quantity)
                balance += quantity or 0
            else:
                balance -= quantity or 0
                issued = None if quantity is None or average is None else float(quantity) * average
            expected[i["registroid"], i["registroitem"]] = (balance, average, issued)
    found = costs(sources(spark, documento=documents, documentoitem=items))
    close = lambda value: None if value is None else pytest.approx(value, rel=1e-9)
    assert found.keys() == expected.keys()
    for key, (balance, average, issued) in expected.items():
        assert found[key] == (balance, close(average), close(issued)), key


def test_median_is_exact_over_the_year_before(spark):
    r = random.Random(5)
    quoted = [(m, d, D(r.randint(1, 400)) / 4, r.randint(1, 3)) for m in (5, 6) for d in range(0, 1500, 3)]
    windows = [(5, 10), (5, 400), (5, 731), (5, 1400), (6, 1), (6, 0), (7, 400), (5, 5000)]
    found = prices.median_before(spark.createDataFrame(windows, "codreduz long, until int"),
                                 spark.createDataFrame(quoted, "codreduz long, day int, price decimal(18,4), n long")).collect()
    expected = {}
    for material, until in windows:
        near = sorted(float(p) for m, d, p, n in quoted if m == material and until - 365 <= d < until for _ in range(n))
        if near:
            expected[material, until] = (len(near), (near[(len(near) - 1) // 2] + near[len(near) // 2]) / 2)
    assert {(x.codreduz, x.until): (x.n_prices, x.median_price) for x in found} == expected and len(expected) == 5


def test_inventory_follows_an_asset_until_its_disposal(spark):
    year = lambda y: datetime.date(y, 6, 1)
    src = sources(
        spark,
        incorporacao=[{"incorporacaoid": a, "incorpgestoraid": 2, "incorpundorcid": 30, "incorporacaodestinoid": 31, "incorpcontacontabilid": 9,
                       "incorporacaovalorincorp": D(100), "incorporacaodataaquisicao": year(y)} for a, y in ((1, 2020), (2, 2021), (3, 2023))],
        transferenciabem=[{"transferenciabemid": 1, "transferenciabemdata": year(2021), "transferenciabemunidorcid": 40},
                          {"transferenciabemid": 2, "transferenciabemdata": year(2022), "transferenciabemctactbid": 8}],
        transferenciabemitem=[{"transferenciabemid": 1, "transfbemitemincorporacaoid": 1, "transferbemitemanterundorcid": 10, "transferbemitemanterdestinoid": 11},
                              {"transferenciabemid": 2, "transfbemitemincorporacaoid": 1, "transferbemitemantercontacontabilid": 7}],
        documento=[{"registro": "baixa", "registroid": 7, "baixadata": datetime.date(2023, 12, 31)}],
        documentoitem=[{"registro": "baixaincorporacao", "registroid": 7, "registroitem": 1, "baixaincorporacaovalor": D(100)}])
    rows = {(r.ano, r.codigo_pat): (r.unit, r.place, r.account, r.valor) for r in inventory.yearly_inventory(src).collect()}
    assert rows == {(2020, 1): (10, 11, 7, D(100)), (2021, 1): (40, None, 7, D(100)), (2021, 2): (30, 31, 9, D(100)),
                    (2023, 2): (30, 31, 9, D(100)), (2023, 3): (30, 31, 9, D(100))}
    assert inventory.yearly_inventory(sources(spark)).count() == 0
