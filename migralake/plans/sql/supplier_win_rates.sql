-- Offers, priced offers and flagged wins per supplier.
SELECT o.itemcompracotacaofornecedorid AS codif, ps.pessoanome AS nome, count(*) AS offers,
       count(o.itemcompracotacaovalorunitario) AS priced_offers,
       count(*) FILTER (WHERE o.itemcompracotacaovencedora = 'S') AS wins,
       CAST(count(*) FILTER (WHERE o.itemcompracotacaovencedora = 'S') AS DOUBLE) / count(*) AS win_rate
FROM itemcompracotacao o LEFT JOIN pessoa ps ON ps.pessoaid = o.itemcompracotacaofornecedorid
GROUP BY 1, 2
