-- Gap-free surrogate key over distinct request lines.
SELECT row_number() OVER (ORDER BY itemcomprapedidoid NULLS FIRST, itemcomprapedidoversao NULLS FIRST,
                                   itemcompraordem NULLS FIRST, itemcompraid, itemcompraversao) AS seq,
       itemcompraid, itemcompraversao
FROM (SELECT DISTINCT * FROM itemcompra) d
