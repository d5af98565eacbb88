-- Stock balance per warehouse and material, with the first day at whose end it is below zero.
WITH l AS (
    SELECT s.destino, s.codreduz, d.datae, coalesce(s.quan1, 0) AS i, coalesce(s.quan2, 0) AS o, coalesce(s.vato1, 0) - coalesce(s.vato2, 0) AS v
    FROM {stock_lines} s JOIN {stock_documents} d ON d.id_requi = s.id_requi
), ends AS (
    SELECT *, sum(i - o) OVER (PARTITION BY destino, codreduz ORDER BY datae NULLS FIRST RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS balance FROM l
)
SELECT destino, codreduz, sum(i) AS qtd_in, sum(o) AS qtd_out, sum(i) - sum(o) AS saldo, sum(v) AS valor, max(datae) AS ultima,
       min(datae) FILTER (WHERE balance < 0) AS negativo_em
FROM ends GROUP BY destino, codreduz
