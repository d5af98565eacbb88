-- Requested quantity per document, item, material, cost centre and tender.
WITH lines AS (
    SELECT DISTINCT * FROM itemcompra
), demand_src AS (
    SELECT p.pedidocompraugid AS ugid,
           coalesce(p.pedidocompracotacaoid, p.pedidocompraid) AS id_ant,
           CASE WHEN p.pedidocompracotacaoid IS NOT NULL THEN 'S' ELSE 'N' END AS flg_cotacao,
           l.itemcompraordem AS item, l.itemcompramaterialid AS codreduz,
           coalesce(p.pedidocompraunidorcid, 0) AS codccusto, p.pedidocompraforprocessoid,
           l.itemcompraquantidade
    FROM lines l JOIN pedidocompra p ON p.pedidocompraid = l.itemcomprapedidoid AND p.pedidocompraversao = l.itemcompraversao
    WHERE l.itemcompraorigem = 1 AND l.itemcompramaterialid IS NOT NULL
)
SELECT ugid, id_ant, flg_cotacao, item, codreduz, codccusto, pedidocompraforprocessoid,
       CAST(sum(itemcompraquantidade) AS DECIMAL(38,4)) AS total_quantidade, CAST(0 AS DECIMAL(18,4)) AS valor
FROM demand_src
GROUP BY ugid, id_ant, flg_cotacao, item, codreduz, codccusto, pedidocompraforprocessoid
