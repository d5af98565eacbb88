-- Situation codes in use, with labels.
SELECT codigo_sit,
       CASE codigo_sit WHEN 1 THEN 'Novo' WHEN 2 THEN 'Bom' WHEN 3 THEN 'Ruim' WHEN 4 THEN 'Péssimo' END AS descricao_sit
FROM (SELECT DISTINCT incorporacaosituacao AS codigo_sit FROM incorporacao) s
