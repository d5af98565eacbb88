-- References between tables that lead nowhere.
WITH refs AS (
    SELECT 'material.materialhierarquiaid' AS reference, materialhierarquiaid AS v, materialhierarquiaid NOT IN (SELECT hierarquiaid FROM hierarquia) AS orphan FROM material
    UNION ALL SELECT 'pedidocompra.pedidocompraforprocessoid' AS reference, pedidocompraforprocessoid AS v, pedidocompraforprocessoid NOT IN (SELECT forprocessoid FROM formalizacaoprocesso) AS orphan FROM pedidocompra
    UNION ALL SELECT 'itemcompra.itemcomprapedidoid' AS reference, itemcomprapedidoid AS v, itemcomprapedidoid NOT IN (SELECT pedidocompraid FROM pedidocompra) AS orphan FROM itemcompra
    UNION ALL SELECT 'itemcompra.itemcompramaterialid' AS reference, itemcompramaterialid AS v, itemcompramaterialid NOT IN (SELECT materialid FROM material) AS orphan FROM itemcompra
    UNION ALL SELECT 'itemcompracotacao.itemcompraid' AS reference, itemcompraid AS v, itemcompraid NOT IN (SELECT itemcompraid FROM itemcompra) AS orphan FROM itemcompracotacao
    UNION ALL SELECT 'itemcompraproposta.itemcomprapropfornecedorid' AS reference, itemcomprapropfornecedorid AS v, itemcomprapropfornecedorid NOT IN (SELECT pessoaid FROM pessoa) AS orphan FROM itemcompraproposta
    UNION ALL SELECT 'autorizacaofornecimentoitem.autforitemcompraid' AS reference, autforitemcompraid AS v, autforitemcompraid NOT IN (SELECT itemcompraid FROM itemcompra) AS orphan FROM documentoitem WHERE registro = 'autorizacaofornecimentoitem'
    UNION ALL SELECT 'movdocitem.movdocitemmaterialid' AS reference, movdocitemmaterialid AS v, movdocitemmaterialid NOT IN (SELECT materialid FROM material) AS orphan FROM documentoitem WHERE registro = 'movdocitem'
    UNION ALL SELECT 'incorporacao.incorpundorcid' AS reference, incorpundorcid AS v, incorpundorcid NOT IN (SELECT registroid FROM cadastro WHERE registro = 'unidadeorcamentaria') AS orphan FROM incorporacao
    UNION ALL SELECT 'incorporacao.incorpcontacontabilid' AS reference, incorpcontacontabilid AS v, incorpcontacontabilid NOT IN (SELECT registroid FROM cadastro WHERE registro = 'contacontabil') AS orphan FROM incorporacao
    UNION ALL SELECT 'baixaincorporacao.registroitem' AS reference, registroitem AS v, registroitem NOT IN (SELECT incorporacaoid FROM incorporacao) AS orphan FROM documentoitem WHERE registro = 'baixaincorporacao'
)
SELECT reference, count(*) AS n_rows, count(*) - count(v) AS n_null, count(*) FILTER (WHERE orphan) AS n_orphans, count(DISTINCT v) FILTER (WHERE orphan) AS n_orphan_values
FROM refs GROUP BY reference
