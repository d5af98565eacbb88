-- Recorded depreciation charges of known assets as ledger events.
WITH c AS (
    SELECT *, substring(replace(atuvaloreshistoricoclassecodigo, '.', ''), 1, 9) AS code FROM documento
    WHERE registro = 'atualizacaovaloreshistorico' AND atuvaloreshistoricoincorporacaoid IN (SELECT incorporacaoid FROM incorporacao)
)
SELECT atuvaloreshistoricoincorporacaoid AS codigo_pat_mov, atuvaloreshistoricodatacorte AS data_mov, atuvaloreshistoricogestoraid AS empresa_mov,
       'R' AS tipo_mov, 'S' AS depreciacao_mov, CASE WHEN regexp_full_match(code, '[0-9]+') THEN CAST(code AS BIGINT) END AS codigo_cpl_mov,
       -atuvaloreshistoricovalortaxa AS valor_taxa, atuvaloreshistoricomesesaatualizar AS qtd_meses,
       -atuvaloreshistoricovalortaxa * atuvaloreshistoricomesesaatualizar AS valor_mov, atuvaloreshistoricocompetenciafinal AS historico_mov
FROM c
