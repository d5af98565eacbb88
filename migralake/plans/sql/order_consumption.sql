-- Ordered quantity and value of each award's tender and material code.
WITH sums AS (
    SELECT h.numlic, i.cadpro, sum(coalesce(i.qtd, 0)) AS q, sum(coalesce(i.prctot, 0)) AS v
    FROM {order_items} i JOIN {order_headers} h ON h.id_cadped = i.id_cadped WHERE h.numlic IS NOT NULL GROUP BY ALL
)
SELECT a.numlic, a.item, a.codif, a.cadpro, coalesce(s.q, 0) AS qtdped, coalesce(s.v, 0) AS vatoped
FROM {awards} a LEFT JOIN sums s ON s.numlic = a.numlic AND s.cadpro = a.cadpro
