-- Each awarded price beside the median price quoted for its material in the year before the tender.
WITH dates AS (
    SELECT forprocessoid AS numlic, arg_max(struct_pack(d := forprocessodata), forprocessoversao).d AS tender_date FROM formalizacaoprocesso GROUP BY 1
), quoted AS (
    SELECT l.itemcompramaterialid AS codreduz, p.pedidocompradata AS day, CAST(o.itemcompracotacaovalorunitario AS DOUBLE) AS price
    FROM itemcompracotacao o JOIN (SELECT DISTINCT * FROM itemcompra) l ON l.itemcompraid = o.itemcompraid AND l.itemcompraversao = o.itemcompraversao
    JOIN pedidocompra p ON p.pedidocompraid = l.itemcomprapedidoid AND p.pedidocompraversao = l.itemcomprapedidoversao
    WHERE o.itemcompracotacaovalorunitario > 0
), awarded AS (
    SELECT a.numlic, a.item, a.codif, a.codreduz, a.vaun1, d.tender_date FROM {awards} a LEFT JOIN dates d ON d.numlic = a.numlic
), reference AS (
    SELECT w.codreduz, w.tender_date, count(*) AS n_prices, median(q.price) AS median_price
    FROM (SELECT DISTINCT codreduz, tender_date FROM awarded) w JOIN quoted q ON q.codreduz = w.codreduz AND q.day BETWEEN w.tender_date - 365 AND w.tender_date - 1
    GROUP BY ALL
)
SELECT a.*, coalesce(r.n_prices, 0) AS n_prices, r.median_price, CAST(a.vaun1 AS DOUBLE) / r.median_price AS ratio
FROM awarded a LEFT JOIN reference r ON r.codreduz = a.codreduz AND r.tender_date = a.tender_date
