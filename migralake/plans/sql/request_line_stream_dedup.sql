-- Each distinct request line once.
SELECT DISTINCT itemcompraid, itemcompraversao, itemcomprapedidoid, itemcomprapedidoversao, itemcompramaterialid,
       itemcompraquantidade
FROM (SELECT DISTINCT * FROM itemcompra) d
