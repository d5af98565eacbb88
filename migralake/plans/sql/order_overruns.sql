-- Materials ordered from a supplier beyond what the tender awarded to it, after amendments.
WITH ordered AS (
    SELECT h.numlic, h.codif, i.cadpro, sum(coalesce(i.qtd, 0)) AS ordered
    FROM {order_items} i JOIN {order_headers} h ON h.id_cadped = i.id_cadped
    WHERE h.numlic IS NOT NULL AND h.codif IS NOT NULL AND i.cadpro <> '' GROUP BY ALL
), awarded AS (
    SELECT a.numlic, a.codif, a.cadpro, sum(coalesce(m.qtdadt, 0)) AS awarded
    FROM {awards} a JOIN {amendments} m ON m.numlic = a.numlic AND m.codif IS NOT DISTINCT FROM a.codif AND m.item IS NOT DISTINCT FROM a.item GROUP BY ALL
)
SELECT o.numlic, o.codif, o.cadpro, o.ordered, coalesce(a.awarded, 0) AS awarded, o.ordered - coalesce(a.awarded, 0) AS excess, a.numlic IS NULL AS no_award
FROM ordered o LEFT JOIN awarded a ON a.numlic = o.numlic AND a.codif = o.codif AND a.cadpro = o.cadpro
WHERE o.ordered > coalesce(a.awarded, 0)
