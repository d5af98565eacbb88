-- Requested quantity, lines and requests per tenant, year and material.
SELECT p.pedidocompraugid AS ugid, p.pedidocompraano AS year, l.itemcompramaterialid AS codreduz,
       count(*) AS n_lines, count(DISTINCT p.pedidocompraid) AS n_requests,
       CAST(coalesce(sum(l.itemcompraquantidade), 0) AS DECIMAL(38,4)) AS quantity
FROM (SELECT DISTINCT * FROM itemcompra) l
JOIN pedidocompra p ON p.pedidocompraid = l.itemcomprapedidoid AND p.pedidocompraversao = l.itemcomprapedidoversao
GROUP BY 1, 2, 3
