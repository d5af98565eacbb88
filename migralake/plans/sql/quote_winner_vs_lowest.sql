-- Flagged winner's price against the lowest price, per quotation line.
WITH g AS (
    SELECT itemcompraid, itemcompraversao, count(*) AS n_offers,
           count(*) FILTER (WHERE itemcompracotacaovencedora = 'S') AS n_flagged,
           min(itemcompracotacaovalorunitario) AS min_price,
           max(itemcompracotacaofornecedorid) FILTER (WHERE itemcompracotacaovencedora = 'S') AS winner_supplier
    FROM itemcompracotacao GROUP BY 1, 2
), winners AS (
    SELECT g.*, (SELECT max(o.itemcompracotacaovalorunitario) FROM itemcompracotacao o
                 WHERE o.itemcompraid = g.itemcompraid AND o.itemcompraversao = g.itemcompraversao
                   AND o.itemcompracotacaovencedora = 'S'
                   AND o.itemcompracotacaofornecedorid = g.winner_supplier) AS winner_price
    FROM g
)
SELECT itemcompraid, itemcompraversao, n_offers, n_flagged, min_price, winner_price,
       winner_price - min_price AS excess,
       CASE WHEN winner_price IS NULL OR min_price IS NULL THEN NULL ELSE winner_price = min_price END AS winner_is_lowest
FROM winners
