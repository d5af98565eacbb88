"""Domain jobs on small built inputs that exercise their stated rules and examples."""

import datetime
from decimal import Decimal as D

from migralake.plans import awards, catalog, quotations, tenders

from .builders import sources


def test_catalog_overflow_codes(spark):
    hier = [{"hierarquiaid": 1, "hierarquiaconcatniveis": "07.03", "hierarquianivel": 2, "hierarquiadesc": "Cabos"}]
    mats = [{"materialid": i, "materialhierarquiaid": 1, "materialdescricao": "x"} for i in range(1, 10002)]
    src = sources(spark, hierarquia=hier, material=mats)
    codes = {r["codreduz"]: r["cadpro"] for r in catalog.catalog(src).collect()}
    assert codes[1] == "007.003.001"
    assert codes[999] == "007.003.999"
    assert codes[1000] == "007.913.000"
    assert codes[9999] == "007.993.999"
    assert codes[10000] == "007.103.000"
    assert codes[10001] == "007.103.001"
    spilled = {(r["subgrupo"], r["subgrupo_origem"]) for r in catalog.overflow_subgroups(src).collect()}
    assert ("913", "03") not in spilled and ("913", "003") in spilled
    assert len(codes) == 10001


def _tender_inputs(amendment_lines):
    """One concluded tender (id 500) with one item of 10 units bid at 5 by supplier 7."""
    day = datetime.date(2023, 5, 1)
    pedido = [{"pedidocompraid": 1, "pedidocompraversao": 1, "pedidocompraugid": 2, "pedidocompraano": 2023,
               "pedidocompradata": day, "pedidocompraforprocessoid": 500, "pedidocompraunidorcid": 40}]
    lines = [{"itemcompraid": 10, "itemcompraversao": 1, "itemcomprapedidoid": 1, "itemcomprapedidoversao": 1,
              "itemcompraordem": 1, "itemcompramaterialid": 900, "itemcompraquantidade": D("10"),
              "itemcompraorigem": 1}]
    for i, (q, price) in enumerate(amendment_lines, start=11):
        lines.append({"itemcompraid": i, "itemcompraversao": 1, "itemcomprapedidoid": 1,
                      "itemcomprapedidoversao": 1, "itemcompraordem": i, "itemcompramaterialid": 900,
                      "itemcompraorigem": 4, "itemcompraaditivoid": 77, "itemcompraaditivoqtde": D(q),
                      "itemcompraaditivovalorunitario": D(price)})
    tender = [{"forprocessoid": 500, "forprocessoversao": 1, "forprocessougid": 2, "forprocessonumero": 3,
               "forprocessoano": 2023, "forprocessosituacao": 3, "forprocessomodalidadeid": 676,
               "forprocessoregistropreco": "S"}]
    proposal = [{"itemcompraid": 10, "itemcompraversao": 1, "itemcomprapropfornecedorid": 7,
                 "itemcomprapropvalorunitario": D("5"), "itemcomprapropvalortotal": D("50")}]
    return dict(pedidocompra=pedido, itemcompra=lines, formalizacaoprocesso=tender, itemcompraproposta=proposal)


def test_amendment_examples(spark):
    cases = [([("5", "8")], (D("15"), D("6"), D("90"))),
             ([("2", "6"), ("-2", "5")], (D("10"), D("5.2"), D("52"))),
             ([("-10", "5")], (D("0"), None, D("0")))]
    for lines, (q, price, value) in cases:
        src = sources(spark, **_tender_inputs(lines))
        [award] = awards.awards(src).collect()
        assert (award["quan1"], award["vaun1"], award["vato1"]) == (D("10"), D("5"), D("50"))
        [row] = awards.amendments(src).collect()
        assert (row["qtdadt"], row["vaunadt"], row["vatoadt"]) == (q, price, value)


def test_price_registry_and_allocations(spark):
    src = sources(spark, **_tender_inputs([("5", "8")]))
    header, lines = awards.price_registry(src)
    assert [(r["numlic"], r["revisao"], r["ultima"]) for r in header.collect()] == [(500, 0, "S")]
    assert [(r["quan"], r["vato"], r["dtval"]) for r in lines.collect()] == [(D("10"), D("50"), None)]
    [alloc] = awards.amended_allocations(src).collect()
    assert (alloc["qtd"], alloc["vato"], alloc["qtdadt"], alloc["vatoadt"]) == (D("10"), D("50"), D("15"), D("90"))


def test_tender_item_collapses_duplicate_offers(spark):
    inputs = _tender_inputs([])
    inputs["itemcompraproposta"] = [
        {"itemcompraid": 10, "itemcompraversao": 1, "itemcomprapropfornecedorid": s,
         "itemcomprapropvalorunitario": D(p), "itemcomprapropvalortotal": D(t)}
        for s, p, t in [(7, "2", "20"), (8, "2", "20"), (9, "4", "40")]]
    src = sources(spark, **inputs)
    [item] = tenders.tender_items(src).collect()
    assert (item["quan"], item["vaun"], item["vato"]) == (D("20"), D("3"), D("60"))


def test_supplier_totals_round_each_line_first(spark):
    pedido = [{"pedidocompraid": 1, "pedidocompraversao": 1, "pedidocompraugid": 2, "pedidocompracotacaoid": 33}]
    lines = [{"itemcompraid": i, "itemcompraversao": 1, "itemcomprapedidoid": 1, "itemcomprapedidoversao": 1,
              "itemcompraordem": i, "itemcompraquantidade": D(q)} for i, q in [(1, "1"), (2, "1"), (3, "5")]]
    offers = [{"itemcompraid": i, "itemcompraversao": 1, "itemcompracotacaofornecedorid": 7,
               "itemcompracotacaovalorunitario": None if p is None else D(p)}
              for i, p in [(1, "1.40"), (2, "2.40"), (3, None)]]
    src = sources(spark, pedidocompra=pedido, itemcompra=lines, itemcompracotacao=offers,
                  pessoa=[{"pessoaid": 7, "pessoanome": "Fornecedor de teste"}])
    [row] = quotations.quote_supplier_totals(src).collect()
    assert row["valorc"] == D("3")


def test_flagged_winner_is_copied_not_the_lowest(spark):
    pedido = [{"pedidocompraid": 1, "pedidocompraversao": 1, "pedidocompraugid": 2, "pedidocompracotacaoid": 33}]
    lines = [{"itemcompraid": 1, "itemcompraversao": 1, "itemcomprapedidoid": 1, "itemcomprapedidoversao": 1,
              "itemcompraordem": 1, "itemcompraquantidade": D("1")}]
    offers = [{"itemcompraid": 1, "itemcompraversao": 1, "itemcompracotacaofornecedorid": s,
               "itemcompracotacaovalorunitario": D(p), "itemcompracotacaovencedora": w}
              for s, p, w in [(1, "9.00", "N"), (2, "10.00", "S")]]
    src = sources(spark, pedidocompra=pedido, itemcompra=lines, itemcompracotacao=offers)
    got = {(r["codif"], r["ganhou"], r["vlrganhou"]) for r in quotations.quote_offers(src).collect()}
    assert got == {(1, 2, D("10")), (2, 2, D("10"))}


def test_load_reconciliation_balances(spark, data_root):
    from migralake.plans import runs
    from migralake.sources.tables import SourceTables

    for folder in ("sf0.001", "odd"):
        src = SourceTables(spark, f"{data_root}/{folder}")
        rows = {r["target"]: r for r in runs.load_reconciliation(src).collect()}
        assert set(rows) == {"quote_headers", "quote_items", "material_catalog", "request_lines"}
        assert all(r["balanced"] for r in rows.values())
        assert rows["request_lines"]["source_rows"] == src.itemcompra.count()
        assert rows["material_catalog"]["source_rows"] == src.material.count()
        for r in rows.values():
            assert r["loaded"] + r["rejected"] == r["source_rows"] and r["rejected"] >= 0


def test_quote_offers_copy_the_flagged_winner_to_every_offer(spark):
    # One quoted request (tenant unknown) with three lines: line order 1 has one flagged
    # winner among many offers, line order 2 two flagged offers, and a line with no
    # order and no flag.
    pedido = [{"pedidocompraid": 1, "pedidocompraversao": 1, "pedidocompracotacaoid": 70}]
    lines = [{"itemcompraid": 10, "itemcompraversao": 1, "itemcomprapedidoid": 1, "itemcomprapedidoversao": 1,
              "itemcompraordem": 1, "itemcompraquantidade": D("2")},
             {"itemcompraid": 11, "itemcompraversao": 1, "itemcomprapedidoid": 1, "itemcomprapedidoversao": 1,
              "itemcompraordem": 2, "itemcompraquantidade": D("1")},
             {"itemcompraid": 12, "itemcompraversao": 1, "itemcomprapedidoid": 1, "itemcomprapedidoversao": 1,
              "itemcompraquantidade": D("1")}]
    offers = [{"itemcompraid": 10, "itemcompraversao": 1, "itemcompracotacaofornecedorid": s,
               "itemcompracotacaovalorunitario": D(s), "itemcompracotacaovencedora": "S" if s == 7 else "N"}
              for s in range(1, 301)]
    offers += [{"itemcompraid": 11, "itemcompraversao": 1, "itemcompracotacaofornecedorid": s,
                "itemcompracotacaovalorunitario": D(p), "itemcompracotacaovencedora": "S"}
               for s, p in ((3, "9"), (5, "4"))]
    offers += [{"itemcompraid": 12, "itemcompraversao": 1, "itemcompracotacaofornecedorid": 8,
                "itemcompracotacaovalorunitario": D("1")}]
    src = sources(spark, pedidocompra=pedido, itemcompra=lines, itemcompracotacao=offers)
    rows = quotations.quote_offers(src).collect()
    assert len(rows) == len(offers)
    by_line = {}
    for r in rows:
        by_line.setdefault(r["itemcompraid"], set()).add((r["ganhou"], r["vlrganhou"]))
    assert by_line[10] == {(7, D("7"))}
    assert by_line[11] == {(5, D("4"))}
    assert by_line[12] == {(None, None)}


def test_request_lines_are_not_gathered_before_their_proposals_are_found(spark):
    inputs = _tender_inputs([])
    inputs["itemcompraproposta"] = [{"itemcompraid": 10, "itemcompraversao": 1, "itemcomprapropfornecedorid": 7,
                                     "itemcomprapropvalorunitario": D("2"), "itemcomprapropvalortotal": D("20")}]
    before = tenders.tender_items(sources(spark, **inputs)).collect()
    inputs["itemcompra"] = inputs["itemcompra"] * 2
    src = sources(spark, **inputs)
    assert tenders.tender_items(src).collect() == before and len(before) == 1
    assert "Aggregate" not in tenders._proposal_lines(src)._jdf.queryExecution().optimizedPlan().toString()


def test_request_lines_are_checked_once(spark):
    from migralake.plans import requests

    src = sources(spark, itemcompra=[{"itemcompraid": 1, "itemcompraversao": 1}] * 3)
    checks = requests.request_line_checks(src)
    assert checks.inputFiles() and all("/line-verdicts-" in f for f in checks.inputFiles())
    assert [r.reason for r in checks.collect()] == ["orphan_request"] * 3


def test_shared_offers_and_proposals_are_read_from_their_written_copies(spark):
    src = sources(spark, **_tender_inputs([]))
    quotations.share_offers(src)
    tenders.share_proposals(src)
    assert any("/priced-offers-" in f for f in quotations.quote_offers(src).inputFiles())
    assert any("/proposal-lines-" in f for f in tenders.tender_lots(src).inputFiles())
