-- Supplier proposals per tender item and price.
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
), pcoll AS (
    SELECT DISTINCT codif, numlic, lotelic, item AS itemp, q, price AS vaun1, total FROM pl
), pgrouped AS (
    SELECT codif, numlic, lotelic, itemp, vaun1, CAST(sum(q) AS DECIMAL(38,4)) AS quan1,
           CAST(sum(total) AS DECIMAL(38,4)) AS vato1
    FROM pcoll GROUP BY codif, numlic, lotelic, itemp, vaun1
), props AS (
    SELECT codif, numlic, itemp, itemp AS item, lotelic, 1 AS sessao, quan1, vaun1, vato1, 'C' AS status, 1 AS subem
    FROM (SELECT *, row_number() OVER (PARTITION BY numlic, itemp, codif
                                       ORDER BY vaun1 NULLS FIRST, lotelic NULLS FIRST, quan1 NULLS FIRST,
                                                vato1 NULLS FIRST) AS r
          FROM pgrouped) g
    WHERE r = 1
)
SELECT * FROM props
