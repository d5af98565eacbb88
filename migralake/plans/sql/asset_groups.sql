-- Asset natures in use as groups.
SELECT codigo_gru,
       CASE codigo_gru WHEN 1 THEN 'Móveis' WHEN 2 THEN 'Imóveis' WHEN 3 THEN 'Intangível' ELSE 'Geral' END AS nogru_gru
FROM (SELECT DISTINCT coalesce(incorporacaonatureza, 0) AS codigo_gru FROM incorporacao) g
