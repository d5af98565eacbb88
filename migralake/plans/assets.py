"""Fixed assets: register, movement ledger, backfill, book value and renumbering.

Every asset (``incorporacao``) becomes a register row and an acquisition event (A).
Transfers (T, or P for a change of account only) and revaluations (R) from the asset
history are appended to one signed ledger; an asset's book value is the sum of its
events. The ledger is numbered gap-free in load order, folded back into the
register, and finally renumbered by date and business rank of the movement kind.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.amounts import parse_br_amount
from ..functions.codes import (ADJUSTMENT_TYPE_CODE, ADJUSTMENT_TYPE_LABEL, ASSET_CONDITION_LABEL, ASSET_GROUP_LABEL, ASSET_GROUP_OTHER, ASSET_ORIGIN,
                               MOVEMENT_KINDS, MOVEMENT_RANK, MOVEMENT_RANK_OTHER, REVALUATION_ACCOUNT, recode)
from ..functions.text import pad_number
from ..operators.lookup import lookup_default
from ..operators.merge import merge_last_wins
from ..operators.numbering import max_id, number_rows
from ..sources.tables import SourceTables
from ..sources.targets import TargetStore
from .centres import asset_units
from .registers import asset_types, disposal_types

MONEY = "decimal(38,4)"
LEDGER_COLUMNS = ["codigo_mov", "hash_sinc", "codigo_pat_mov", "empresa_mov", "tipo_mov", "data_mov",
                  "valor_mov", "codigo_cpl_mov", "codigo_cpl_ant_mov", "codigo_set_mov", "unid_ant",
                  "subunid_ant", "depreciacao_mov"]
EVENT_TYPES = {
    "codigo_pat_mov": "bigint", "empresa_mov": "bigint", "tipo_mov": "string", "data_mov": "date",
    "valor_mov": MONEY, "codigo_cpl_mov": "bigint", "codigo_cpl_ant_mov": "bigint",
    "codigo_set_mov": "bigint", "unid_ant": "bigint", "subunid_ant": "bigint", "depreciacao_mov": "string",
    "transferenciabemid": "bigint",
}
# Slices of the ledger that are loaded and reloaded together.
SLICES = {"A": ("A",), "T/P": ("T", "P"), "R": ("R",)}
# Slices that are loaded after the ledger itself. Depreciation shares kind R with the
# revaluations and differs by its flag, so each of the two reloads alone.
LATER_SLICES = {"D": "depreciation", "B": "disposals"}


def asset_conditions(src: SourceTables) -> DataFrame:
    """Situation codes in use (NULL included), with their labels."""
    codes = src.incorporacao.select(F.col("incorporacaosituacao").alias("codigo_sit")).distinct()
    return codes.select("codigo_sit", recode("codigo_sit", ASSET_CONDITION_LABEL).alias("descricao_sit"))


def asset_groups(src: SourceTables) -> DataFrame:
    """Asset natures in use as asset groups; a NULL nature is group 0."""
    codes = (src.incorporacao.select(F.coalesce(F.col("incorporacaonatureza"), F.lit(0)).alias("codigo_gru"))
             .distinct())
    return codes.select("codigo_gru", recode("codigo_gru", ASSET_GROUP_LABEL, ASSET_GROUP_OTHER).alias("nogru_gru"))


def movement_kinds(spark: SparkSession) -> DataFrame:
    """The ledger's movement kinds and their labels, a fixed dimension of five rows."""
    return spark.createDataFrame(list(MOVEMENT_KINDS.items()), "codigo_tmv string, descricao_tmv string")


def adjustment_types(src: SourceTables) -> DataFrame:
    """The revaluation adjustment type, once for every tenant that holds assets."""
    tenants = (src.incorporacao.where(F.col("incorpgestoraid").isNotNull())
               .select(F.col("incorpgestoraid").alias("empresa_aju")).distinct())
    return tenants.select(F.lit(ADJUSTMENT_TYPE_CODE).alias("codigo_aju"), "empresa_aju",
                          F.lit(ADJUSTMENT_TYPE_LABEL).alias("descricao_aju"))


def asset_locations(src: SourceTables) -> DataFrame:
    """Every (unit, place) pair that holds an asset, with a gap-free location code."""
    def build():
        pairs = (src.incorporacao.where(F.col("incorpundorcid").isNotNull()
                                        & F.col("incorporacaodestinoid").isNotNull())
                 .select(F.col("incorpundorcid").alias("unidade"), F.col("incorporacaodestinoid").alias("destino"))
                 .distinct())
        return number_rows(pairs, ["unidade", "destino"], "codigo_set").select("codigo_set", "unidade", "destino")
    return src.derived("asset_locations", build)


def _with_location(df: DataFrame, locations: DataFrame, unit: Column, place: Column, out: str) -> DataFrame:
    keyed = df.withColumn("__u", F.coalesce(unit, F.lit(0))).withColumn("__p", F.coalesce(place, F.lit(0)))
    return lookup_default(keyed, locations, {"__u": "unidade", "__p": "destino"}, {"codigo_set": out},
                          {out: 0}).drop("__u", "__p")


REGISTER_COLUMNS = ["codigo_pat", "empresa", "chapa_pat", "codigo_cpl_pat", "orig_pat", "codigo_set_pat",
                    "codigo_set_atu_pat", "dtaq_pat", "dtlan_pat", "valaqu_pat", "valatu_pat"]


def asset_register(src: SourceTables) -> DataFrame:
    """One register row per asset with padded tag, recoded origin and location code."""
    def build():
        i = src.incorporacao
        located = _with_location(i, asset_locations(src), F.col("incorpundorcid"),
                                 F.col("incorporacaodestinoid"), "codigo_set_pat")
        return located.select(
            F.col("incorporacaoid").alias("codigo_pat"),
            F.col("incorpgestoraid").alias("empresa"),
            pad_number("incorporacaoplaquetanumero", 6).alias("chapa_pat"),
            F.col("incorpcontacontabilid").alias("codigo_cpl_pat"),
            recode("incorporacaooperacao", ASSET_ORIGIN).alias("orig_pat"),
            F.col("codigo_set_pat").cast("long").alias("codigo_set_pat"),
            F.col("codigo_set_pat").cast("long").alias("codigo_set_atu_pat"),
            F.col("incorporacaodataaquisicao").alias("dtaq_pat"),
            F.col("incorporacaodata").alias("dtlan_pat"),
            F.col("incorporacaovalorincorp").alias("valaqu_pat"),
            F.col("incorporacaovaloratual").alias("valatu_pat"))
    return src.derived("asset_register", build)


def _conform(events: DataFrame) -> DataFrame:
    """Give an event set every ledger column (missing ones NULL) with ledger types."""
    cols = []
    for name, dtype in EVENT_TYPES.items():
        c = F.col(name) if name in events.columns else F.lit(None)
        cols.append(c.cast(dtype).alias(name))
    return events.select(*cols)


def asset_acquisitions(src: SourceTables) -> DataFrame:
    """One acquisition event (A) per register row."""
    r = asset_register(src)
    return r.select(
        F.col("codigo_pat").alias("codigo_pat_mov"), F.col("empresa").alias("empresa_mov"),
        F.lit("A").alias("tipo_mov"), F.col("dtaq_pat").alias("data_mov"),
        F.col("valaqu_pat").alias("valor_mov"), F.col("codigo_cpl_pat").alias("codigo_cpl_mov"),
        F.col("codigo_set_pat").alias("codigo_set_mov"), F.lit(None).cast("string").alias("depreciacao_mov"))


def asset_transfers(src: SourceTables) -> DataFrame:
    """One T (or P, account change only) event per transferred asset."""
    h = src.transferenciabem
    items = src.transferenciabemitem
    joined = items.join(h, "transferenciabemid", "inner")
    unit, place = F.col("transferenciabemunidorcid"), F.col("transferenciabemdestinoid")
    located = _with_location(joined, asset_locations(src), unit, place, "codigo_set_mov")
    return located.select(
        "transferenciabemid",
        F.col("transfbemitemincorporacaoid").alias("codigo_pat_mov"),
        F.col("transferenciabemgestoraid").alias("empresa_mov"),
        F.when(unit.isNull() & place.isNull(), F.lit("P")).otherwise(F.lit("T")).alias("tipo_mov"),
        F.col("transferenciabemdata").alias("data_mov"),
        F.lit(0).cast("decimal(18,4)").alias("valor_mov"),
        F.col("codigo_set_mov").cast("long").alias("codigo_set_mov"),
        F.col("transferenciabemctactbid").alias("codigo_cpl_mov"),
        F.col("transferbemitemanterundorcid").alias("unid_ant"),
        F.col("transferbemitemanterdestinoid").alias("subunid_ant"),
        F.col("transferbemitemantercontacontabilid").alias("codigo_cpl_ant_mov"))


def _revaluation_rows(src: SourceTables) -> DataFrame:
    """Distinct action-10 history rows of known assets, with both amounts parsed."""
    hist = src.incorporacaohistorico.where(F.col("incorporacaohistoricoacao") == 10).distinct()
    assets = src.incorporacao.select("incorporacaoid", "incorpgestoraid")
    known = hist.join(assets, "incorporacaoid", "inner")
    return (known.withColumn("__de", parse_br_amount("incorporacaohistoricode"))
            .withColumn("__para", parse_br_amount("incorporacaohistoricopara")))


def asset_revaluations(src: SourceTables) -> DataFrame:
    """Revaluation events (R): parsed new value minus parsed old value."""
    rows = _revaluation_rows(src).where(F.col("__de").isNotNull() & F.col("__para").isNotNull())
    return rows.select(
        F.col("incorporacaoid").alias("codigo_pat_mov"), F.col("incorpgestoraid").alias("empresa_mov"),
        F.lit("R").alias("tipo_mov"), F.col("incorporacaohistoricodata").alias("data_mov"),
        (F.col("__para") - F.col("__de")).cast(MONEY).alias("valor_mov"),
        F.lit(REVALUATION_ACCOUNT).cast("long").alias("codigo_cpl_mov"), F.lit("N").alias("depreciacao_mov"))


def revaluation_rejects(src: SourceTables) -> DataFrame:
    """Revaluation history rows whose old, new or both amounts do not parse."""
    rows = _revaluation_rows(src)
    de_bad, para_bad = F.col("__de").isNull(), F.col("__para").isNull()
    reason = (F.when(de_bad & para_bad, F.lit("both")).when(de_bad, F.lit("de"))
              .when(para_bad, F.lit("para")))
    return (rows.select("incorporacaoid", "incorporacaohistoricodata", "incorporacaohistoricode",
                        "incorporacaohistoricopara", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def asset_depreciation(src: SourceTables) -> DataFrame:
    """Recorded depreciation charges of known assets as ledger events (kind R, flagged as depreciation)."""
    known = src.incorporacao.select(F.col("incorporacaoid").alias("atuvaloreshistoricoincorporacaoid"))
    charges = src.records("documento", "atualizacaovaloreshistorico").join(known, "atuvaloreshistoricoincorporacaoid", "left_semi")
    code = F.substring(F.replace("atuvaloreshistoricoclassecodigo", F.lit("."), F.lit("")), 1, 9)
    rate, months = -F.col("atuvaloreshistoricovalortaxa"), F.col("atuvaloreshistoricomesesaatualizar")
    return charges.select(
        F.col("atuvaloreshistoricoincorporacaoid").alias("codigo_pat_mov"), F.col("atuvaloreshistoricodatacorte").alias("data_mov"),
        F.col("atuvaloreshistoricogestoraid").alias("empresa_mov"), F.lit("R").alias("tipo_mov"), F.lit("S").alias("depreciacao_mov"),
        F.when(code.rlike("^[0-9]+$"), code).cast("long").alias("codigo_cpl_mov"), rate.cast("decimal(18,4)").alias("valor_taxa"),
        months.alias("qtd_meses"), (rate * months).cast(MONEY).alias("valor_mov"),
        F.col("atuvaloreshistoricocompetenciafinal").alias("historico_mov"))


def asset_disposals(src: SourceTables) -> DataFrame:
    """Recorded disposals as ledger events (B) that take the disposed value off the books."""
    disposals = src.records("documento", "baixa").select("registroid", "baixagestoraid", "baixadata", "baixaoperacao", "baixahistorico")
    return src.records("documentoitem", "baixaincorporacao").select("registroid", "registroitem", "baixaincorporacaovalor").join(disposals, "registroid").select(
        F.col("registroid").alias("baixaid"), F.col("registroitem").alias("codigo_pat_mov"), F.col("baixagestoraid").alias("empresa_mov"),
        F.lit("B").alias("tipo_mov"), F.col("baixadata").alias("data_mov"),
        (-F.col("baixaincorporacaovalor")).cast("decimal(18,4)").alias("valor_mov"), F.col("baixaoperacao").alias("codigo_bai_mov"),
        F.col("baixahistorico").alias("historico_mov"))


def value_events(src: SourceTables) -> DataFrame:
    """Every event that changes a known asset's book value, by kind: asset, date and signed value (NULL counts as 0)."""
    assets = src.incorporacao.select(F.col("incorporacaoid").alias("codigo_pat_mov"))
    acquired = src.incorporacao.select(F.col("incorporacaoid").alias("codigo_pat_mov"), F.col("incorporacaodataaquisicao").alias("data_mov"),
                                       F.col("incorporacaovalorincorp").alias("valor_mov"))
    kinds = {"acquired": acquired, "revalued": asset_revaluations(src), "depreciated": asset_depreciation(src),
             "disposed": asset_disposals(src).join(assets, "codigo_pat_mov", "left_semi")}
    parts = [df.select("codigo_pat_mov", "data_mov", F.coalesce("valor_mov", F.lit(0)).cast(MONEY).alias("valor_mov"), F.lit(k).alias("kind"))
             for k, df in kinds.items()]
    return parts[0].union(parts[1]).union(parts[2]).union(parts[3])


def asset_roll_forward(src: SourceTables) -> DataFrame:
    """Opening balance, changes by kind and closing balance per tenant, account and year.

    Events are summed up per year first; the balance carried on from year to year then
    passes over one row per year, however many assets an account has.
    """
    owners = src.incorporacao.select(F.col("incorporacaoid").alias("codigo_pat_mov"), F.col("incorpgestoraid").alias("empresa"),
                                     F.col("incorpcontacontabilid").alias("conta"))
    kinds = ["acquired", "revalued", "depreciated", "disposed"]
    years = value_events(src).join(owners, "codigo_pat_mov").groupBy("empresa", "conta", F.year("data_mov").alias("ano")).agg(
        *[F.sum(F.when(F.col("kind") == k, F.col("valor_mov")).otherwise(F.lit(0))).cast(MONEY).alias(k) for k in kinds])
    so_far = Window.partitionBy("empresa", "conta").orderBy(F.col("ano").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    change = sum((F.col(k) for k in kinds[1:]), F.col(kinds[0]))
    closing = F.sum(change).over(so_far)
    return years.select("empresa", "conta", "ano", (closing - change).cast(MONEY).alias("opening"), *kinds, closing.cast(MONEY).alias("closing"))


def account_reclassifications(src: SourceTables) -> DataFrame:
    """Book value moved between accounts by asset transfers, with old and new account by name.

    An asset's book value on a day is its running total by day, so an asset with
    many events and many transfers costs one row per day and never a pair of them.
    Undated events count from the start, an undated transfer takes in all events.
    """
    first_day, last_day = F.lit("0001-01-01").cast("date"), F.lit("9999-12-31").cast("date")
    header = src.transferenciabem.select("transferenciabemid", F.col("transferenciabemgestoraid").alias("empresa"), F.col("transferenciabemdata").alias("data_mov"),
                                         F.col("transferenciabemctactbid").alias("to_account"))
    moves = src.transferenciabemitem.join(header.where("to_account is not null"), "transferenciabemid").select(
        "empresa", "data_mov", F.col("transferbemitemantercontacontabilid").alias("from_account"), "to_account",
        F.col("transfbemitemincorporacaoid").alias("asset"), F.coalesce("data_mov", last_day).alias("day"))
    moves = (moves.where(~F.col("from_account").eqNullSafe(F.col("to_account"))).distinct()
             .join(src.incorporacao.select(F.col("incorporacaoid").alias("asset")), "asset", "left_semi"))
    events = value_events(src).select(F.col("codigo_pat_mov").alias("asset"), F.coalesce("data_mov", first_day).alias("day"), "valor_mov")
    days = events.union(moves.select("asset", "day", F.lit(0).cast(MONEY))).groupBy("asset", "day").agg(F.sum("valor_mov").alias("change"))
    so_far = Window.partitionBy("asset").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    value = days.select("asset", "day", F.sum("change").over(so_far).alias("value"))
    journal = moves.join(value, ["asset", "day"]).groupBy("empresa", "data_mov", "from_account", "to_account").agg(
        F.count(F.lit(1)).alias("n_assets"), F.sum("value").cast(MONEY).alias("valor"))
    # One dimension in two roles: the account left and the account entered.
    accounts = src.records("cadastro", "contacontabil").select("registroid", "contacontabildescricao")
    role = lambda name: accounts.toDF(f"{name}_account", f"{name}_name")
    return journal.join(role("from"), "from_account", "left").join(role("to"), "to_account", "left").select(
        "empresa", "data_mov", "from_account", "to_account", "from_name", "to_name", "n_assets", "valor")


def _load_order(events: DataFrame) -> list[Column]:
    """Ledger load order: A by date and asset, T/P by transfer and asset, R by date, asset, value."""
    kind = F.col("tipo_mov")
    slice_no = F.when(kind == "A", 1).when(kind.isin("T", "P"), 2).otherwise(3)
    dated = F.when(kind.isin("T", "P"), F.lit(None).cast("date")).otherwise(F.col("data_mov"))
    return [slice_no.asc(), dated.asc_nulls_first(), F.col("transferenciabemid").asc_nulls_first(),
            F.col("codigo_pat_mov").asc_nulls_first(), F.col("valor_mov").asc_nulls_first(),
            F.col("empresa_mov").asc_nulls_first(), F.col("data_mov").asc_nulls_first()]


def ledger_events(src: SourceTables, kinds: tuple[str, ...] = ("A", "T/P", "R")) -> DataFrame:
    """Unnumbered events of the given slices, with every ledger column."""
    builders = {"A": asset_acquisitions, "T/P": asset_transfers, "R": asset_revaluations}
    frames = [_conform(builders[k](src)) for k in kinds]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def asset_ledger(src: SourceTables) -> DataFrame:
    """The movement ledger numbered gap-free in load order (``hash_sinc`` keeps that id)."""
    def build():
        numbered = number_rows(ledger_events(src), _load_order(ledger_events(src)), "codigo_mov")
        return numbered.withColumn("hash_sinc", F.col("codigo_mov")).select(*LEDGER_COLUMNS)
    return src.derived("asset_ledger", build)


def backfill(src: SourceTables) -> DataFrame:
    """Per register asset: location and account before its first transfer.

    'First' is the smallest ledger id. The location comes from the first T/P event
    with both previous unit and place, if that pair is a known location (a later
    event is never tried); the account from the first T/P event with a previous
    account. One grouped pass over the ledger gives both.
    """
    def build():
        moves = asset_ledger(src).where(F.col("tipo_mov").isin("T", "P"))
        with_pair = F.col("unid_ant").isNotNull() & F.col("subunid_ant").isNotNull()
        firsts = moves.groupBy(F.col("codigo_pat_mov").alias("codigo_pat")).agg(
            F.min(F.when(with_pair, F.struct("codigo_mov", "unid_ant", "subunid_ant"))).alias("__loc"),
            F.min(F.when(F.col("codigo_cpl_ant_mov").isNotNull(),
                         F.struct("codigo_mov", "codigo_cpl_ant_mov"))).alias("__acc"))
        firsts = firsts.select("codigo_pat", F.col("__loc.unid_ant").alias("__u"),
                               F.col("__loc.subunid_ant").alias("__p"),
                               F.col("__acc.codigo_cpl_ant_mov").alias("__acct"))
        located = lookup_default(firsts, asset_locations(src), {"__u": "unidade", "__p": "destino"},
                                 {"codigo_set": "__set"})
        reg = asset_register(src).select("codigo_pat", "codigo_set_pat", "codigo_set_atu_pat", "codigo_cpl_pat")
        out = reg.join(located.select("codigo_pat", "__set", "__acct"), "codigo_pat", "left")
        new_set = F.coalesce(F.col("__set"), F.col("codigo_set_pat"))
        new_acct = F.coalesce(F.col("__acct"), F.col("codigo_cpl_pat"))
        return out.select("codigo_pat", new_set.alias("codigo_set_pat"), "codigo_set_atu_pat",
                          new_acct.alias("codigo_cpl_pat"), new_set.alias("a_codigo_set_mov"),
                          new_acct.alias("a_codigo_cpl_mov"))
    return src.derived("asset_backfill", build)


def backfilled_ledger(src: SourceTables) -> DataFrame:
    """The ledger with each A event rewound to its pre-transfer location and account."""
    fix = backfill(src).select(F.col("codigo_pat").alias("codigo_pat_mov"), F.lit("A").alias("tipo_mov"),
                               "a_codigo_set_mov", "a_codigo_cpl_mov")
    led = asset_ledger(src).join(fix, ["codigo_pat_mov", "tipo_mov"], "left")
    is_a = F.col("a_codigo_set_mov").isNotNull() | F.col("a_codigo_cpl_mov").isNotNull() | (F.col("tipo_mov") == "A")
    return led.select(*[
        (F.when(is_a & (F.col("tipo_mov") == "A"), F.col("a_codigo_set_mov")).otherwise(F.col(c)).alias(c)
         if c == "codigo_set_mov" else
         F.when(is_a & (F.col("tipo_mov") == "A"), F.col("a_codigo_cpl_mov")).otherwise(F.col(c)).alias(c)
         if c == "codigo_cpl_mov" else F.col(c))
        for c in LEDGER_COLUMNS])


STATE_COLUMNS = ["codigo_pat", "valatu_pat", "dtlan_rev", "codigo_cpl_pat", "dtbai_pat", "codigo_bai_pat"]


def current_state(src: SourceTables) -> DataFrame:
    """Book value, last revaluation date and account of every register asset.

    One grouped pass over the ledger: the value sum, the R event and the P event
    with the largest id (as structs, so date and account come from that very row).
    """
    def build():
        led = asset_ledger(src)
        per_asset = led.groupBy(F.col("codigo_pat_mov").alias("codigo_pat")).agg(
            F.sum("valor_mov").alias("__value"),
            F.max(F.when(F.col("tipo_mov") == "R", F.struct("codigo_mov", "data_mov"))).alias("__rev"),
            F.max(F.when(F.col("tipo_mov") == "P", F.struct("codigo_mov", "codigo_cpl_mov"))).alias("__p"))
        reg = asset_register(src).select("codigo_pat", "valatu_pat")
        back = backfill(src).select("codigo_pat", "codigo_cpl_pat")
        joined = reg.join(back, "codigo_pat", "inner").join(per_asset, "codigo_pat", "left")
        return joined.select(
            "codigo_pat",
            F.coalesce(F.col("__value"), F.col("valatu_pat")).cast(MONEY).alias("valatu_pat"),
            F.col("__rev.data_mov").alias("dtlan_rev"),
            F.when(F.col("__p").isNotNull(), F.col("__p.codigo_cpl_mov"))
             .otherwise(F.col("codigo_cpl_pat")).alias("codigo_cpl_pat"),
            F.lit(None).cast("date").alias("dtbai_pat"),
            F.lit(None).cast("int").alias("codigo_bai_pat"))
    return src.derived("asset_state", build)


def book_value_by_account(src: SourceTables) -> DataFrame:
    """Book value and asset count per tenant and account after the ledger is folded."""
    reg = asset_register(src).select("codigo_pat", "empresa")
    state = current_state(src).join(reg, "codigo_pat", "inner")
    return (state.groupBy("empresa", "codigo_cpl_pat")
            .agg(F.count(F.lit(1)).alias("n_assets"), F.sum("valatu_pat").cast(MONEY).alias("book_value")))


def resequenced_ledger(src: SourceTables) -> DataFrame:
    """The backfilled ledger renumbered by date (NULL first), kind rank, then load order."""
    led = backfilled_ledger(src)
    rank = recode("tipo_mov", MOVEMENT_RANK, MOVEMENT_RANK_OTHER)
    order = [F.col("data_mov").asc_nulls_first(), rank.asc(), F.col("hash_sinc").asc()]
    return number_rows(led.drop("codigo_mov"), order, "codigo_mov").select(*LEDGER_COLUMNS)


def ledger_append(src: SourceTables) -> DataFrame:
    """Transfers and revaluations numbered after the acquisitions already in the ledger."""
    existing = number_rows(ledger_events(src, ("A",)), _load_order(ledger_events(src, ("A",))), "codigo_mov")
    new = ledger_events(src, ("T/P", "R"))
    start = max_id(existing, "codigo_mov") + 1
    numbered = number_rows(new, _load_order(new), "codigo_mov", start=start)
    return numbered.select("codigo_mov", "codigo_pat_mov", "tipo_mov", "data_mov")


def transfer_flows(src: SourceTables) -> DataFrame:
    """Asset moves between budget units per year (T moves only)."""
    h = src.transferenciabem.where(F.col("transferenciabemunidorcid").isNotNull()
                                   | F.col("transferenciabemdestinoid").isNotNull())
    moves = src.transferenciabemitem.join(h, "transferenciabemid", "inner")
    return (moves.groupBy(F.year("transferenciabemdata").alias("year"),
                          F.col("transferbemitemanterundorcid").alias("from_unit"),
                          F.col("transferenciabemunidorcid").alias("to_unit"))
            .agg(F.count(F.lit(1)).alias("n_moves"),
                 F.countDistinct("transfbemitemincorporacaoid").alias("n_assets")))


# ---------------------------------------------------------------- loads

# Completion flags of the asset parameters, set once the register has been derived
# from the ledger: the account correlation is done and the chart of accounts is mapped.
PARAMETER_FLAGS = ("correlacao_pcasp_ok", "correlacao_planocontas")
LEDGER_TABLE = "asset_ledger"


def load_register(store: TargetStore, src: SourceTables) -> DataFrame:
    """Write the register and let later jobs read the written copy."""
    return src.pin("asset_register", store.replace("asset_register", asset_register(src).select(*REGISTER_COLUMNS)))


def load_ledger(store: TargetStore, src: SourceTables) -> DataFrame:
    """Write the numbered ledger by slice and let later jobs read the written copy."""
    return src.pin("asset_ledger", write_ledger(store, asset_ledger(src)).select(*LEDGER_COLUMNS))


def write_ledger(store: TargetStore, ledger: DataFrame) -> DataFrame:
    """Write the ledger with one versioned folder per movement-kind slice; return it read back.

    A full load starts the ledger afresh: slices that are loaded later are emptied.
    """
    for key, kinds in SLICES.items():
        store.replace_slice(LEDGER_TABLE, key, ledger.where(F.col("tipo_mov").isin(*kinds)))
    for key in LATER_SLICES:
        if store.exists(store.slice_name(LEDGER_TABLE, key)):
            store.replace_slice(LEDGER_TABLE, key, store.read(store.slice_name(LEDGER_TABLE, key)).limit(0))
    return store.read_slices(LEDGER_TABLE, list(SLICES))


def reload_ledger_slice(store: TargetStore, src: SourceTables, key: str) -> DataFrame:
    """Rebuild one slice from the sources and swap it in; the other slices keep their ids.

    New rows are numbered 1..n in load order after the largest id of the other
    slices. The new slice is written to a new version before it becomes current, so
    the ledger being read is never overwritten, and an empty slice replaces the old
    one with an empty version.
    """
    if key not in SLICES:
        raise ValueError(f"unknown ledger slice {key!r}; expected one of {sorted(SLICES)}")
    base = _largest_id(store, key)
    events = ledger_events(src, (key,))
    numbered = number_rows(events, _load_order(events), "codigo_mov", start=base + 1)
    store.replace_slice(LEDGER_TABLE, key, numbered.withColumn("hash_sinc", F.col("codigo_mov"))
                        .select(*LEDGER_COLUMNS))
    return store.read_slices(LEDGER_TABLE, list(SLICES))


def _largest_id(store: TargetStore, key: str) -> int:
    """Largest ledger id outside slice ``key``, 0 if there is none."""
    others = [k for k in [*SLICES, *LATER_SLICES] if k != key and store.exists(store.slice_name(LEDGER_TABLE, k))]
    return max_id(store.read_slices(LEDGER_TABLE, others), "codigo_mov") if others else 0


def load_later_slice(store: TargetStore, key: str, events: DataFrame) -> DataFrame:
    """Write ``events`` as the slice ``key`` of the ledger, numbered after all others; nothing else is touched.

    The slice keeps the columns that only its events have; they are NULL in the rest of the ledger.
    """
    order = [F.col(c).asc_nulls_first() for c in ("data_mov", "codigo_pat_mov", *[c for c in events.columns if c not in ("data_mov", "codigo_pat_mov")])]
    numbered = number_rows(events, order, "codigo_mov", start=_largest_id(store, key) + 1)
    return store.replace_slice(LEDGER_TABLE, key, numbered.withColumn("hash_sinc", F.col("codigo_mov")))


def fold_disposals(store: TargetStore, src: SourceTables, disposals: DataFrame) -> DataFrame:
    """Set each disposed asset's date and reason in the register; of several disposals the latest holds."""
    register = store.read_or("asset_register", asset_register(src).select(*REGISTER_COLUMNS)).drop("dtbai_pat", "codigo_bai_pat")
    blank = register.withColumn("dtbai_pat", F.lit(None).cast("date")).withColumn("codigo_bai_pat", F.lit(None).cast("int"))
    return store.replace("asset_register", merge_last_wins(
        blank, disposals.withColumnRenamed("codigo_pat_mov", "codigo_pat"), ["codigo_pat"],
        {"dtbai_pat": "data_mov", "codigo_bai_pat": "codigo_bai_mov"}, [F.col("data_mov"), F.col("baixaid")]))


def apply_backfill(store: TargetStore, src: SourceTables) -> tuple[DataFrame, DataFrame]:
    """Rewind the A slice and the register to the pre-transfer location and account."""
    fix = src.pin("asset_backfill", store.replace("asset_backfill", backfill(src)))
    a_events = backfilled_ledger(src).where(F.col("tipo_mov") == "A")
    store.replace_slice(LEDGER_TABLE, "A", a_events)
    reg = (asset_register(src).drop("codigo_set_pat", "codigo_cpl_pat")
           .join(fix.select("codigo_pat", "codigo_set_pat", "codigo_cpl_pat"), "codigo_pat", "left"))
    register = store.replace("asset_register", reg.select(*REGISTER_COLUMNS))
    return fix, register


def apply_state(store: TargetStore, src: SourceTables) -> DataFrame:
    """Fold the ledger into the register and set the parameter completion flags."""
    state = current_state(src)
    reg = (store.read("asset_register").drop("valatu_pat", "codigo_cpl_pat")
           .join(state.select("codigo_pat", "valatu_pat", "codigo_cpl_pat", "dtlan_rev", "dtbai_pat",
                              "codigo_bai_pat"), "codigo_pat", "left"))
    written = store.replace("asset_register", reg)
    flags = src.spark.createDataFrame([tuple("S" for _ in PARAMETER_FLAGS)],
                                      ", ".join(f"{f} string" for f in PARAMETER_FLAGS))
    store.replace("asset_parameters", flags)
    # The register holds one row per asset, so its written copy carries the state as loaded.
    return written.select(*STATE_COLUMNS)


def migrate_assets(store: TargetStore, src: SourceTables) -> dict[str, DataFrame]:
    """Every fixed-asset job in order: register, events, ledger, backfill, state, resequence."""
    out = {"movement_kinds": store.replace("movement_kinds", movement_kinds(src.spark)),
           "adjustment_types": store.replace("adjustment_types", adjustment_types(src)),
           "asset_conditions": store.replace("asset_conditions", asset_conditions(src)),
           "asset_groups": store.replace("asset_groups", asset_groups(src)),
           "asset_types": store.replace("asset_types", asset_types(src.cadastro, src.incorporacao)),
           "asset_disposal_types": store.replace("asset_disposal_types", disposal_types(src.documento)),
           "asset_units": store.replace("asset_units", asset_units(src)),
           "asset_locations": src.pin("asset_locations", store.replace("asset_locations", asset_locations(src))),
           "revaluation_amount_rejects": store.replace("revaluation_amount_rejects", revaluation_rejects(src))}
    out["asset_register"] = load_register(store, src)
    out["asset_ledger"] = load_ledger(store, src)
    out["asset_origin_backfill"], out["asset_register"] = apply_backfill(store, src)
    out["asset_current_state"] = apply_state(store, src)
    out["asset_register"] = store.read("asset_register")
    out["asset_ledger_resequence"] = store.replace("asset_ledger_resequenced", resequenced_ledger(src))
    out["asset_depreciation"] = load_later_slice(store, "D", asset_depreciation(src))
    out["asset_disposals"] = load_later_slice(store, "B", asset_disposals(src))
    out["asset_register"] = fold_disposals(store, src, out["asset_disposals"])
    return out


def migration_summary(results: dict[str, DataFrame]) -> DataFrame:
    """One row per written target with its row count.

    Each target contributes a one-row count of its written table; the rows are
    stacked into one plan, so all counts run as a single job when it is read.
    """
    rows = [df.agg(F.count(F.lit(1)).cast("long").alias("rows")).select(F.lit(name).alias("target"), "rows")
            for name, df in results.items()]
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


# ---------------------------------------------------------------- queries

def run_asset_conditions(spark: SparkSession, source_dir: str) -> DataFrame:
    return asset_conditions(SourceTables(spark, source_dir))


def run_asset_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    return asset_groups(SourceTables(spark, source_dir))


def run_asset_locations(spark: SparkSession, source_dir: str) -> DataFrame:
    return TargetStore.for_source(spark, source_dir).replace("asset_locations", asset_locations(SourceTables(spark, source_dir)))


def run_asset_register(spark: SparkSession, source_dir: str) -> DataFrame:
    register = asset_register(SourceTables(spark, source_dir)).select(*REGISTER_COLUMNS)
    return TargetStore.for_source(spark, source_dir).replace("asset_register", register)


def run_asset_acquisitions(spark: SparkSession, source_dir: str) -> DataFrame:
    return asset_acquisitions(SourceTables(spark, source_dir))


def run_asset_transfers(spark: SparkSession, source_dir: str) -> DataFrame:
    return asset_transfers(SourceTables(spark, source_dir))


def run_asset_revaluations(spark: SparkSession, source_dir: str) -> DataFrame:
    return asset_revaluations(SourceTables(spark, source_dir))


def run_revaluation_amount_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    return revaluation_rejects(SourceTables(spark, source_dir))


def run_asset_ledger(spark: SparkSession, source_dir: str) -> DataFrame:
    return write_ledger(TargetStore.for_source(spark, source_dir), asset_ledger(SourceTables(spark, source_dir))).select(*LEDGER_COLUMNS)


def run_asset_ledger_slice_reload(spark: SparkSession, source_dir: str, kind: str = "R") -> DataFrame:
    src, store = SourceTables(spark, source_dir), TargetStore.for_source(spark, source_dir)
    write_ledger(store, asset_ledger(src))
    reloaded = reload_ledger_slice(store, src, kind)
    return reloaded.select("codigo_mov", "tipo_mov", "codigo_pat_mov", "valor_mov")


def run_asset_origin_backfill(spark: SparkSession, source_dir: str) -> DataFrame:
    src, store = SourceTables(spark, source_dir), TargetStore.for_source(spark, source_dir)
    load_register(store, src)
    load_ledger(store, src)
    return apply_backfill(store, src)[0]


def run_asset_current_state(spark: SparkSession, source_dir: str) -> DataFrame:
    src, store = SourceTables(spark, source_dir), TargetStore.for_source(spark, source_dir)
    load_register(store, src)
    load_ledger(store, src)
    apply_backfill(store, src)
    return apply_state(store, src).select(*STATE_COLUMNS)


def run_asset_ledger_resequence(spark: SparkSession, source_dir: str) -> DataFrame:
    resequenced = resequenced_ledger(SourceTables(spark, source_dir))
    written = TargetStore.for_source(spark, source_dir).replace("asset_ledger_resequenced", resequenced)
    return written.select("codigo_mov", "hash_sinc", "codigo_pat_mov", "tipo_mov", "data_mov")


def run_ledger_append_numbering(spark: SparkSession, source_dir: str) -> DataFrame:
    return ledger_append(SourceTables(spark, source_dir))


def run_book_value_by_account(spark: SparkSession, source_dir: str) -> DataFrame:
    return book_value_by_account(SourceTables(spark, source_dir))


def run_asset_transfer_flows(spark: SparkSession, source_dir: str) -> DataFrame:
    return transfer_flows(SourceTables(spark, source_dir))


def run_asset_depreciation(spark: SparkSession, source_dir: str) -> DataFrame:
    events = asset_depreciation(SourceTables(spark, source_dir))
    return load_later_slice(TargetStore.for_source(spark, source_dir), "D", events).select(*events.columns)


def run_asset_disposals(spark: SparkSession, source_dir: str) -> DataFrame:
    src, store = SourceTables(spark, source_dir), TargetStore.for_source(spark, source_dir)
    events = asset_disposals(src)
    loaded = load_later_slice(store, "B", events)
    fold_disposals(store, src, loaded)
    return loaded.select(*events.columns)


def run_asset_roll_forward(spark: SparkSession, source_dir: str) -> DataFrame:
    return asset_roll_forward(SourceTables(spark, source_dir))


def run_account_reclassifications(spark: SparkSession, source_dir: str) -> DataFrame:
    return account_reclassifications(SourceTables(spark, source_dir))


def run_asset_migration_run(spark: SparkSession, source_dir: str) -> DataFrame:
    return migration_summary(migrate_assets(TargetStore.for_source(spark, source_dir), SourceTables(spark, source_dir)))
