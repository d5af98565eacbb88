-- Recorded asset disposals as ledger events with negated value, reason and note.
SELECT i.registroid AS baixaid, i.registroitem AS codigo_pat_mov, d.baixagestoraid AS empresa_mov, 'B' AS tipo_mov, d.baixadata AS data_mov,
       -i.baixaincorporacaovalor AS valor_mov, d.baixaoperacao AS codigo_bai_mov, d.baixahistorico AS historico_mov
FROM documentoitem i JOIN documento d ON d.registro = 'baixa' AND d.registroid = i.registroid WHERE i.registro = 'baixaincorporacao'
