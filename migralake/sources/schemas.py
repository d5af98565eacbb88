"""Declared schemas of the source extract.

Ids are LONG, versions and codes INT, money and quantities DECIMAL(18,4), dates DATE
and text STRING. Streaming readers and tests bind to these by name.
"""

from __future__ import annotations

from pyspark.sql import types as T

L, I, S, D = T.LongType(), T.IntegerType(), T.StringType(), T.DateType()
M = T.DecimalType(18, 4)


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "hierarquia": _schema(
        ("hierarquiaid", L), ("hierarquiaconcatniveis", S), ("hierarquianivel", I),
        ("hierarquiadesc", S), ("hierarquiasituacao", S), ("hierarquiagrupoid", L),
        ("hierarquiasubgrupoid", L)),
    "material": _schema(
        ("materialid", L), ("materialhierarquiaid", L), ("materialundmedidaid", L),
        ("materialdescricao", S), ("materialcaract", S), ("materialconciddesc", S),
        ("materialtipo", I), ("materialsituacao", S)),
    "pessoa": _schema(("pessoaid", L), ("pessoanome", S)),
    "pedidocompra": _schema(
        ("pedidocompraid", L), ("pedidocompraversao", I), ("pedidocompraugid", L),
        ("pedidocomprapedido", L), ("pedidocompraano", I), ("pedidocompradata", D),
        ("pedidocomprasituacao", I), ("pedidocomprajustificativa", S),
        ("pedidocompraobservacao", S), ("pedidocompraunidorcid", L),
        ("pedidocomprasolicitanteid", L), ("pedidocompracotacaoid", L),
        ("pedidocompracotacaoversao", I), ("pedidocompraforprocessoid", L)),
    "itemcompra": _schema(
        ("itemcompraid", L), ("itemcompraversao", I), ("itemcomprapedidoid", L),
        ("itemcomprapedidoversao", I), ("itemcompraordem", I), ("itemcompranumitemseq", I),
        ("itemcompramaterialid", L), ("itemcompraquantidade", M), ("itemcompraorigem", I),
        ("itemcompratipocota", I), ("itemcompraloteid", L), ("itemcompraaditivoid", L),
        ("itemcompraaditivoqtde", M), ("itemcompraaditivovalorunitario", M)),
    "itemcompracotacao": _schema(
        ("itemcompraid", L), ("itemcompraversao", I), ("itemcompracotacaofornecedorid", L),
        ("itemcompracotacaovalorunitario", M), ("itemcompracotacaovencedora", S),
        ("itemcompracotacaoempatada", S)),
    "formalizacaoprocesso": _schema(
        ("forprocessoid", L), ("forprocessoversao", I), ("forprocessougid", L),
        ("forprocessonumero", L), ("forprocessoano", I), ("forprocessodata", D),
        ("forprocessoaudienciapublicadata", D), ("forprocessodatafimcred", D),
        ("forprocessohorainiciocred", S), ("forprocessosituacao", I),
        ("forprocessoregistropreco", S), ("forprocessoobraid", L),
        ("forprocessovalorestimado", M), ("forprocessojustificativa", S),
        ("forprocessomodalidadeid", L), ("forprocessocotacaoid", L),
        ("forprocessocotacaoversao", I)),
    "itemcompraproposta": _schema(
        ("itemcompraid", L), ("itemcompraversao", I), ("itemcomprapropfornecedorid", L),
        ("itemcomprapropvalorunitario", M), ("itemcomprapropvalortotal", M)),
    "incorporacao": _schema(
        ("incorporacaoid", L), ("incorpgestoraid", L), ("incorporacaonatureza", I),
        ("incorporacaoplaquetanumero", L), ("incorpcontacontabilid", L),
        ("incorpundorcid", L), ("incorporacaodestinoid", L), ("incorporacaooperacao", I),
        ("incorporacaosituacao", I), ("incorporacaoestadoconserv", I),
        ("incorporacaodescricao", S), ("incorporacaodiscriminacao", S),
        ("incorporacaodata", D), ("incorporacaodataaquisicao", D),
        ("incorporacaovalorincorp", M), ("incorporacaovaloratual", M),
        ("incorporacaovalorresidual", M), ("incorpfornecedorid", L),
        ("incorporacaonotaentrada", S)),
    "transferenciabem": _schema(
        ("transferenciabemid", L), ("transferenciabemgestoraid", L),
        ("transferenciabemcodigo", L), ("transferenciabemdata", D),
        ("transferenciabemunidorcid", L), ("transferenciabemdestinoid", L),
        ("transferenciabemctactbid", L)),
    "transferenciabemitem": _schema(
        ("transferenciabemid", L), ("transfbemitemincorporacaoid", L),
        ("transferbemitemanterundorcid", L), ("transferbemitemanterdestinoid", L),
        ("transferbemitemantercontacontabilid", L)),
    "incorporacaohistorico": _schema(
        ("incorporacaoid", L), ("incorporacaohistoricoacao", I),
        ("incorporacaohistoricodata", D), ("incorporacaohistoricode", S),
        ("incorporacaohistoricopara", S)),
    # The next four hold several kinds of record each; ``registro`` names the kind.
    "cadastro": _schema(
        ("registro", S), ("registroid", L), ("unidademedidasigla", S), ("unidademedidadescricao", S),
        ("almoxarifadodescricao", S), ("orgaocodigo", S), ("orgaocodigodesc", S), ("undorcorgaoid", L),
        ("undorccodigo", S), ("undorccodigodesc", S), ("undorcdescricao", S), ("undorcsituacao", S),
        ("contacontabildescricao", S), ("contacontabilcodigoniveltce", S), ("historicopadraodesc", S)),
    "documento": _schema(
        ("registro", S), ("registroid", L), ("autforugid", L), ("autfornumero", L), ("autforano", I),
        ("autfordataemissao", D), ("autforfornecedorid", L), ("autforforprocessoid", L),
        ("movdocgestoraid", L), ("movdocano", I), ("movdocnumero", L), ("movdocdata", D),
        ("movdoctipodoc", I), ("movdocalmoxarifadoid", L), ("movdocunidadeorcamentariaid", L),
        ("movdocobservacao", S), ("movdochistoricopadraoid", L), ("movdocfornecedorid", L),
        ("movdocnumerone", L), ("baixagestoraid", L), ("baixadata", D), ("baixaoperacao", I),
        ("baixahistorico", S), ("atuvaloreshistoricoincorporacaoid", L), ("atuvaloreshistoricodatacorte", D),
        ("atuvaloreshistoricogestoraid", L), ("atuvaloreshistoricoclassecodigo", S),
        ("atuvaloreshistoricovalortaxa", M), ("atuvaloreshistoricomesesaatualizar", I),
        ("atuvaloreshistoricocompetenciafinal", S), ("ataregprecougid", L), ("ataregprecoata", L),
        ("ataregprecoano", I), ("ataregprecofornecedorid", L), ("ataregprecoforprocessoid", L),
        ("ataregprecodatatermino", D), ("contratougid", L), ("contratoprocessoid", L)),
    "documentoitem": _schema(
        ("registro", S), ("registroid", L), ("registroitem", L), ("autforitemcompraid", L),
        ("autforitemqtdeaut", M), ("autforitemqtdetotal", M), ("autforitemvalorunitario", M),
        ("movdocitemgestoraid", L), ("movdocitemunidorcid", L), ("movdocitemmaterialid", L),
        ("movdocitemalmoxarifadoid", L), ("movdocitemqtde", M), ("movdocitemvalorunitario", M),
        ("baixaincorporacaovalor", M)),
    "participante": _schema(
        ("registro", S), ("habilitacaolicforprocessoid", L), ("habilitacaolicforprocessoversao", I),
        ("habilitacaolicfornid", L), ("habilitacaolicsituacaofornecedor", I), ("contratoid", L),
        ("contratorespservidorid", L), ("contratoresptipo", I), ("contratoresprepresentanteid", L)),
}
