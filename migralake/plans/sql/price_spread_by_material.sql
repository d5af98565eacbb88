-- Quoted unit-price spread per material.
SELECT l.itemcompramaterialid AS codreduz, count(*) AS n_offers, count(o.itemcompracotacaovalorunitario) AS n_priced,
       count(DISTINCT o.itemcompracotacaofornecedorid) AS n_suppliers,
       min(o.itemcompracotacaovalorunitario) AS min_price, max(o.itemcompracotacaovalorunitario) AS max_price,
       CAST(avg(o.itemcompracotacaovalorunitario) AS DOUBLE) AS avg_price
FROM itemcompracotacao o
JOIN (SELECT DISTINCT * FROM itemcompra) l ON l.itemcompraid = o.itemcompraid AND l.itemcompraversao = o.itemcompraversao
WHERE l.itemcompramaterialid IS NOT NULL
GROUP BY 1
