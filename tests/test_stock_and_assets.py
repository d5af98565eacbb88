"""Stock balances, asset disposals, depreciation and the roll-forward on small inputs made up for the tests."""

import datetime
from decimal import Decimal as D

from migralake.plans import assets
from migralake.sources.targets import TargetStore

from .builders import sources


def day(n):
    return datetime.date(2024, 1, n)


def document(id, kind, date, **more):
    return {"registro": "movdoc", "registroid": id, "movdoctipodoc": kind, "movdocdata": date, "movdocano": 2024} | more


def line(doc, item, quantity, price="1", material=5, warehouse=3):
    return {"registro": "movdocitem", "registroid": doc, "registroitem": item, "movdocitemqtde": quantity and D(quantity), "movdocitemvalorunitario": D(price),
            "movdocitemmaterialid": material, "movdocitemalmoxarifadoid": warehouse}


def history():
    return dict(
        incorporacao=[{"incorporacaoid": i, "incorpgestoraid": 2, "incorpcontacontabilid": 9, "incorporacaovalorincorp": D(v), "incorporacaodataaquisicao": datetime.date(y, 5, 1)}
                      for i, v, y in ((1, 1000, 2020), (2, 500, 2022))],
        incorporacaohistorico=[{"incorporacaoid": 1, "incorporacaohistoricoacao": 10, "incorporacaohistoricodata": datetime.date(2022, 1, 1),
                                "incorporacaohistoricode": "1.000,00", "incorporacaohistoricopara": "1.200,50"}],
        documento=[{"registro": "atualizacaovaloreshistorico", "registroid": 1, "atuvaloreshistoricoincorporacaoid": 1, "atuvaloreshistoricodatacorte": datetime.date(2022, 12, 31),
                    "atuvaloreshistoricoclassecodigo": "1.2.3.8.1.02.03.00", "atuvaloreshistoricovalortaxa": D("10.5"), "atuvaloreshistoricomesesaatualizar": 3},
                   {"registro": "baixa", "registroid": 7, "baixadata": datetime.date(2023, 1, 1), "baixaoperacao": 2},
                   {"registro": "baixa", "registroid": 8, "baixadata": datetime.date(2023, 6, 1), "baixaoperacao": 5}],
        documentoitem=[{"registro": "baixaincorporacao", "registroid": d, "registroitem": a, "baixaincorporacaovalor": D(v)} for d, a, v in ((7, 1, 100), (8, 1, 50), (7, 99, 1))])


def test_each_opening_is_the_closing_before_it(spark):
    rows = sorted(assets.asset_roll_forward(sources(spark, **history())).collect(), key=lambda r: r.ano)
    assert [(r.ano, r.opening, r.acquired, r.revalued, r.depreciated, r.disposed, r.closing) for r in rows] == [
        (2020, D(0), D(1000), D(0), D(0), D(0), D(1000)),
        (2022, D(1000), D(500), D("200.5"), D("-31.5"), D(0), D(1669)),
        (2023, D(1669), D(0), D(0), D(0), D(-150), D(1519))]


def test_later_slices_reload_alone_and_disposals_reach_the_register(spark, scratch_dir):
    src, store = sources(spark, **history()), TargetStore(spark, f"{scratch_dir}/t")
    assets.write_ledger(store, assets.asset_ledger(src))
    keys = [*assets.SLICES, *assets.LATER_SLICES]
    rows = lambda key: sorted(map(str, store.read(store.slice_name(assets.LEDGER_TABLE, key)).collect()))
    assets.load_later_slice(store, "D", assets.asset_depreciation(src))
    disposals = assets.load_later_slice(store, "B", assets.asset_disposals(src))
    before = {k: rows(k) for k in keys}
    assets.load_later_slice(store, "D", assets.asset_depreciation(src).limit(0))
    assert {k: rows(k) for k in keys} == before | {"D": []}
    assets.load_later_slice(store, "D", assets.asset_depreciation(src))
    assets.reload_ledger_slice(store, src, "R")
    assert {k: len(rows(k)) for k in keys} == {"A": 2, "T/P": 0, "R": 1, "D": 1, "B": 3}
    whole = store.read_slices(assets.LEDGER_TABLE, keys).collect()
    assert len({r.codigo_mov for r in whole}) == 7 and {r.codigo_bai_mov for r in whole} == {None, 2, 5}
    [charge] = [r for r in whole if r.depreciacao_mov == "S"]
    assert (charge.codigo_cpl_mov, charge.valor_mov) == (123810203, D("-31.5"))
    assets.fold_disposals(store, src, disposals)
    assert {r.codigo_pat: (r.dtbai_pat, r.codigo_bai_pat) for r in store.read("asset_register").collect()} == {1: (datetime.date(2023, 6, 1), 5), 2: (None, None)}


def test_reclassification_names_both_accounts_and_takes_the_value_of_that_day(spark):
    move = lambda id, date, to: {"transferenciabemid": id, "transferenciabemgestoraid": 2, "transferenciabemdata": date, "transferenciabemctactbid": to}
    src = sources(spark, **history(), cadastro=[{"registro": "contacontabil", "registroid": 9, "contacontabildescricao": "old"}],
                  transferenciabem=[move(1, datetime.date(2021, 1, 1), 8), move(2, None, 9), move(3, datetime.date(2023, 1, 1), 9)],
                  transferenciabemitem=[{"transferenciabemid": t, "transfbemitemincorporacaoid": a, "transferbemitemantercontacontabilid": f}
                                        for t, a, f in ((1, 1, 9), (2, 1, 8), (3, 2, 9), (3, 1, None))])
    rows = {(r.data_mov, r.from_account, r.to_account): (r.from_name, r.to_name, r.n_assets, r.valor) for r in assets.account_reclassifications(src).collect()}
    assert rows == {(datetime.date(2021, 1, 1), 9, 8): ("old", None, 1, D(1000)), (None, 8, 9): (None, "old", 1, D(1019)),
                    (datetime.date(2023, 1, 1), None, 9): (None, "old", 1, D(1069))}
