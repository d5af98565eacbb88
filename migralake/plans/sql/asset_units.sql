-- Budget units of the asset register, with the tenant derived from the unit code.
SELECT registroid AS codigo_des, CASE substring(undorccodigo, 2, 1) WHEN '1' THEN 3 WHEN '3' THEN 4 ELSE CAST(substring(undorccodigo, 2, 1) AS BIGINT) END AS empresa_des,
       undorcdescricao AS nauni_des, CASE WHEN undorcsituacao = 'A' THEN 'N' ELSE 'S' END AS ocultar_des
FROM cadastro WHERE registro = 'unidadeorcamentaria' AND regexp_matches(substring(undorccodigo, 2, 1), '^[0-9]$')
