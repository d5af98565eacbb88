-- Days from the first purchase request to the tender date.
WITH t AS (
    SELECT forprocessoid AS numlic, forprocessodata AS tender_date
    FROM (SELECT *, row_number() OVER (PARTITION BY forprocessoid ORDER BY forprocessoversao DESC) AS r
          FROM formalizacaoprocesso) f WHERE r = 1
), r AS (
    SELECT pedidocompraforprocessoid AS numlic, count(DISTINCT pedidocompraid) AS n_requests,
           min(pedidocompradata) AS first_request
    FROM pedidocompra WHERE pedidocompraforprocessoid IS NOT NULL GROUP BY 1
)
SELECT r.numlic, r.n_requests, r.first_request, t.tender_date,
       CAST(t.tender_date - r.first_request AS INTEGER) AS lag_days
FROM r JOIN t ON t.numlic = r.numlic
