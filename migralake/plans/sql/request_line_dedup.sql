-- Each distinct request line once.
SELECT DISTINCT itemcompraid, itemcompraversao, itemcomprapedidoid, itemcomprapedidoversao, itemcompraordem,
       itemcompramaterialid, itemcompraquantidade, itemcompraorigem
FROM (SELECT DISTINCT * FROM itemcompra) d
