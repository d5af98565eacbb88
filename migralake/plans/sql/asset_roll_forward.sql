-- Opening balance, changes by kind and closing balance per tenant, account and year.
WITH events AS (
    SELECT codigo_pat_mov, data_mov, valor_mov, 1 AS k FROM {asset_acquisitions} a
    UNION ALL SELECT codigo_pat_mov, data_mov, valor_mov, 2 FROM {asset_revaluations} r
    UNION ALL SELECT codigo_pat_mov, data_mov, valor_mov, 3 FROM {asset_depreciation} d
    UNION ALL SELECT codigo_pat_mov, data_mov, valor_mov, 4 FROM {asset_disposals} b
), e AS (
    SELECT i.incorpgestoraid AS empresa, i.incorpcontacontabilid AS conta, year(data_mov) AS ano, k, coalesce(valor_mov, 0) AS v
    FROM events JOIN incorporacao i ON i.incorporacaoid = codigo_pat_mov
), y AS (
    SELECT empresa, conta, ano, coalesce(sum(v) FILTER (WHERE k = 1), 0) AS acquired, coalesce(sum(v) FILTER (WHERE k = 2), 0) AS revalued,
           coalesce(sum(v) FILTER (WHERE k = 3), 0) AS depreciated, coalesce(sum(v) FILTER (WHERE k = 4), 0) AS disposed FROM e GROUP BY ALL
)
SELECT *, opening + acquired + revalued + depreciated + disposed AS closing
FROM (SELECT y.*, (SELECT coalesce(sum(v), 0) FROM e WHERE e.empresa IS NOT DISTINCT FROM y.empresa AND e.conta IS NOT DISTINCT FROM y.conta
                   AND coalesce(e.ano, -1) < coalesce(y.ano, -1)) AS opening FROM y) o
