-- Tender items from proposals, linked to demand.
WITH lines AS (
    SELECT DISTINCT * FROM itemcompra
), pl AS (
    SELECT p.pedidocompraforprocessoid AS numlic,
           coalesce(l.itemcompranumitemseq, l.itemcompraordem) AS item,
           CASE WHEN l.itemcompraloteid IS NULL THEN NULL ELSE (CASE WHEN length(CAST(l.itemcompraloteid AS VARCHAR)) >= 8 THEN CAST(l.itemcompraloteid AS VARCHAR) ELSE lpad(CAST(l.itemcompraloteid AS VARCHAR), 8, '0') END) END AS lotelic,
           pr.itemcomprapropfornecedorid AS codif, l.itemcompramaterialid AS codreduz, l.itemcompraorigem,
           l.itemcompraquantidade AS q, pr.itemcomprapropvalorunitario AS price, pr.itemcomprapropvalortotal AS total
    FROM itemcompraproposta pr
    JOIN lines l ON l.itemcompraid = pr.itemcompraid AND l.itemcompraversao = pr.itemcompraversao
    JOIN pedidocompra p ON p.pedidocompraid = l.itemcomprapedidoid AND p.pedidocompraversao = l.itemcomprapedidoversao
    WHERE p.pedidocompraforprocessoid IS NOT NULL
), dlines AS (
    SELECT DISTINCT * FROM itemcompra
), demand_src AS (
    SELECT p.pedidocompraugid AS ugid,
           coalesce(p.pedidocompracotacaoid, p.pedidocompraid) AS id_ant,
           CASE WHEN p.pedidocompracotacaoid IS NOT NULL THEN 'S' ELSE 'N' END AS flg_cotacao,
           l.itemcompraordem AS item, l.itemcompramaterialid AS codreduz,
           coalesce(p.pedidocompraunidorcid, 0) AS codccusto, p.pedidocompraforprocessoid,
           l.itemcompraquantidade
    FROM dlines l JOIN pedidocompra p ON p.pedidocompraid = l.itemcomprapedidoid AND p.pedidocompraversao = l.itemcompraversao
    WHERE l.itemcompraorigem = 1 AND l.itemcompramaterialid IS NOT NULL
), demand AS (
    SELECT ugid, id_ant, flg_cotacao, item, codreduz, codccusto, pedidocompraforprocessoid
    FROM demand_src GROUP BY ugid, id_ant, flg_cotacao, item, codreduz, codccusto, pedidocompraforprocessoid
), linked AS (
    SELECT s.numlic, s.lotelic, s.item, d.item AS item_dem, s.codreduz, d.codccusto,
           coalesce(s.q, 0) AS q, coalesce(s.price, 0) AS price, coalesce(s.total, 0) AS total
    FROM pl s LEFT JOIN demand d ON d.pedidocompraforprocessoid = s.numlic AND d.codreduz = s.codreduz
    WHERE s.codreduz IS NOT NULL AND s.itemcompraorigem <> 4
), tgrouped AS (
    SELECT numlic, lotelic, item, item_dem, codreduz, min(codccusto) AS codccusto,
           CAST(sum(q) AS DECIMAL(38,4)) AS quan, CAST(avg(price) AS DECIMAL(38,8)) AS vaun,
           CAST(sum(total) AS DECIMAL(38,4)) AS vato
    FROM (SELECT DISTINCT * FROM linked) x
    GROUP BY numlic, lotelic, item, item_dem, codreduz
), titems AS (
    SELECT numlic, item, lotelic, item_dem, codreduz, codccusto, quan, vaun, vato
    FROM (SELECT *, row_number() OVER (PARTITION BY numlic, item
                                       ORDER BY item_dem NULLS FIRST, lotelic NULLS FIRST, codreduz NULLS FIRST,
                                                codccusto NULLS FIRST, quan NULLS FIRST, vaun NULLS FIRST,
                                                vato NULLS FIRST) AS r
          FROM tgrouped) g
    WHERE r = 1
)
SELECT * FROM titems
