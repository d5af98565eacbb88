-- How far each request line got: quotation, tender, award, order.
WITH l AS (
    SELECT DISTINCT * FROM itemcompra i WHERE itemcompraversao = (SELECT max(itemcompraversao) FROM itemcompra j WHERE j.itemcompraid = i.itemcompraid)
), t AS (
    SELECT l.itemcompraid, p.pedidocompraugid AS ugid, p.pedidocompraforprocessoid AS numlic, l.itemcompramaterialid AS codreduz, l.itemcompraquantidade AS quantity,
           p.pedidocompradata AS requested_on,
           (SELECT count(DISTINCT itemcompracotacaofornecedorid) FROM itemcompracotacao q WHERE q.itemcompraid = l.itemcompraid) AS n_quotes,
           (SELECT count(DISTINCT itemcomprapropfornecedorid) FROM itemcompraproposta q WHERE q.itemcompraid = l.itemcompraid) AS n_proposals,
           coalesce(p.pedidocompraforprocessoid IN (SELECT numlic FROM {tenders} t WHERE comp = 3), false) AS concluded,
           (SELECT count(DISTINCT registroid) FROM documentoitem o WHERE o.registro = 'autorizacaofornecimentoitem' AND o.autforitemcompraid = l.itemcompraid) AS n_orders,
           (SELECT coalesce(sum(autforitemqtdeaut), 0) FROM documentoitem o WHERE o.registro = 'autorizacaofornecimentoitem' AND o.autforitemcompraid = l.itemcompraid) AS ordered_quantity,
           (SELECT min(d.autfordataemissao) FROM documentoitem o JOIN documento d ON d.registro = 'autorizacaofornecimento' AND d.registroid = o.registroid
            WHERE o.registro = 'autorizacaofornecimentoitem' AND o.autforitemcompraid = l.itemcompraid) AS first_order
    FROM l LEFT JOIN pedidocompra p ON p.pedidocompraid = l.itemcomprapedidoid AND p.pedidocompraversao = l.itemcomprapedidoversao
)
SELECT *, CASE WHEN n_orders > 0 THEN 'ordered' WHEN n_proposals > 0 AND concluded THEN 'awarded' WHEN n_proposals > 0 OR numlic IS NOT NULL THEN 'tendered'
               WHEN n_quotes > 0 THEN 'quoted' ELSE 'requested' END AS stage
FROM t
