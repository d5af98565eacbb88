-- Request document numbers and the note quoting them.
SELECT pedidocompraid, pedidocompraversao, numero,
       CASE WHEN numero IS NULL THEN NULL
            ELSE 'Nº Solicitação: ' || numero || coalesce(' - ' || pedidocompraobservacao, '') END AS obs
FROM (SELECT *, CASE WHEN pedidocomprapedido IS NULL OR pedidocompraano IS NULL THEN NULL
            ELSE (CASE WHEN length(CAST(pedidocomprapedido AS VARCHAR)) >= 5 THEN CAST(pedidocomprapedido AS VARCHAR)
                       ELSE lpad(CAST(pedidocomprapedido AS VARCHAR), 5, '0') END)
                 || '/' || CAST(pedidocompraano % 2000 AS VARCHAR) END AS numero FROM pedidocompra) p
