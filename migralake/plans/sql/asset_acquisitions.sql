-- One acquisition event per register row.
WITH reg AS (
WITH loc AS (
    SELECT row_number() OVER (ORDER BY unidade, destino) AS codigo_set, unidade, destino
    FROM (SELECT DISTINCT incorpundorcid AS unidade, incorporacaodestinoid AS destino
          FROM incorporacao
          WHERE incorpundorcid IS NOT NULL AND incorporacaodestinoid IS NOT NULL) p
)
SELECT i.incorporacaoid AS codigo_pat,
       i.incorpgestoraid AS empresa,
       CASE WHEN length(CAST(i.incorporacaoplaquetanumero AS VARCHAR)) >= 6
            THEN CAST(i.incorporacaoplaquetanumero AS VARCHAR)
            ELSE lpad(CAST(i.incorporacaoplaquetanumero AS VARCHAR), 6, '0') END AS chapa_pat,
       i.incorpcontacontabilid AS codigo_cpl_pat,
       CASE i.incorporacaooperacao WHEN 1 THEN 'C' WHEN 2 THEN 'D' WHEN 3 THEN 'P' WHEN 4 THEN 'O'
            WHEN 5 THEN 'I' WHEN 6 THEN 'I' WHEN 8 THEN 'I' WHEN 7 THEN 'F' END AS orig_pat,
       coalesce(l.codigo_set, 0) AS codigo_set_pat,
       coalesce(l.codigo_set, 0) AS codigo_set_atu_pat,
       i.incorporacaodataaquisicao AS dtaq_pat,
       i.incorporacaodata AS dtlan_pat,
       i.incorporacaovalorincorp AS valaqu_pat,
       i.incorporacaovaloratual AS valatu_pat
FROM incorporacao i
LEFT JOIN loc l ON l.unidade = coalesce(i.incorpundorcid, 0) AND l.destino = coalesce(i.incorporacaodestinoid, 0)
)
SELECT codigo_pat AS codigo_pat_mov, empresa AS empresa_mov, 'A' AS tipo_mov, dtaq_pat AS data_mov,
       valaqu_pat AS valor_mov, codigo_cpl_pat AS codigo_cpl_mov, codigo_set_pat AS codigo_set_mov,
       CAST(NULL AS VARCHAR) AS depreciacao_mov
FROM reg
