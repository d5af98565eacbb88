-- Book value per asset: acquisition value plus revaluation deltas.
WITH loc AS (
    SELECT row_number() OVER (ORDER BY unidade, destino) AS codigo_set, unidade, destino
    FROM (SELECT DISTINCT incorpundorcid AS unidade, incorporacaodestinoid AS destino
          FROM incorporacao
          WHERE incorpundorcid IS NOT NULL AND incorporacaodestinoid IS NOT NULL) p
), reg AS (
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

), tr AS (
SELECT it.transferenciabemid, it.transfbemitemincorporacaoid AS codigo_pat_mov,
       h.transferenciabemgestoraid AS empresa_mov,
       CASE WHEN h.transferenciabemunidorcid IS NULL AND h.transferenciabemdestinoid IS NULL THEN 'P' ELSE 'T' END AS tipo_mov,
       h.transferenciabemdata AS data_mov,
       CAST(0 AS DECIMAL(18,4)) AS valor_mov,
       coalesce(l.codigo_set, 0) AS codigo_set_mov,
       h.transferenciabemctactbid AS codigo_cpl_mov,
       it.transferbemitemanterundorcid AS unid_ant,
       it.transferbemitemanterdestinoid AS subunid_ant,
       it.transferbemitemantercontacontabilid AS codigo_cpl_ant_mov
FROM transferenciabemitem it
JOIN transferenciabem h ON h.transferenciabemid = it.transferenciabemid
LEFT JOIN loc l ON l.unidade = coalesce(h.transferenciabemunidorcid, 0)
               AND l.destino = coalesce(h.transferenciabemdestinoid, 0)
), rows AS (
    SELECT DISTINCT h.* FROM incorporacaohistorico h
    WHERE h.incorporacaohistoricoacao = 10
      AND h.incorporacaoid IN (SELECT incorporacaoid FROM incorporacao)
), parsed AS (
    SELECT r.*, CASE WHEN regexp_full_match(replace(replace(trim(r.incorporacaohistoricode), '.', ''), ',', '.'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
            THEN CAST(replace(replace(trim(r.incorporacaohistoricode), '.', ''), ',', '.') AS DECIMAL(38,4)) END AS de,
           CASE WHEN regexp_full_match(replace(replace(trim(r.incorporacaohistoricopara), '.', ''), ',', '.'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
            THEN CAST(replace(replace(trim(r.incorporacaohistoricopara), '.', ''), ',', '.') AS DECIMAL(38,4)) END AS para
    FROM rows r
), rv AS (
SELECT p.incorporacaoid AS codigo_pat_mov, i.incorpgestoraid AS empresa_mov, 'R' AS tipo_mov,
       p.incorporacaohistoricodata AS data_mov, CAST(p.para - p.de AS DECIMAL(38,4)) AS valor_mov,
       CAST(237110301 AS BIGINT) AS codigo_cpl_mov, 'N' AS depreciacao_mov
FROM parsed p JOIN incorporacao i ON i.incorporacaoid = p.incorporacaoid
WHERE p.de IS NOT NULL AND p.para IS NOT NULL
)
SELECT i.incorporacaoid AS codigo_pat,
       CAST(coalesce(i.incorporacaovalorincorp, 0) + coalesce(sum(rv.valor_mov), 0) AS DECIMAL(38,4)) AS valor,
       count(rv.codigo_pat_mov) AS n_revaluations
FROM incorporacao i LEFT JOIN rv ON rv.codigo_pat_mov = i.incorporacaoid
GROUP BY i.incorporacaoid, i.incorporacaovalorincorp
