-- Book value, last revaluation date and account per asset.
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
), events AS (
    SELECT 1 AS slice, codigo_pat AS codigo_pat_mov, empresa AS empresa_mov, 'A' AS tipo_mov, dtaq_pat AS data_mov,
           CAST(valaqu_pat AS DECIMAL(38,4)) AS valor_mov, codigo_cpl_pat AS codigo_cpl_mov,
           CAST(NULL AS BIGINT) AS codigo_cpl_ant_mov, codigo_set_pat AS codigo_set_mov, CAST(NULL AS BIGINT) AS unid_ant,
           CAST(NULL AS BIGINT) AS subunid_ant, CAST(NULL AS VARCHAR) AS depreciacao_mov,
           CAST(NULL AS BIGINT) AS transferenciabemid
    FROM reg
    UNION ALL
    SELECT 2, codigo_pat_mov, empresa_mov, tipo_mov, data_mov, CAST(valor_mov AS DECIMAL(38,4)), codigo_cpl_mov,
           codigo_cpl_ant_mov, codigo_set_mov, unid_ant, subunid_ant, CAST(NULL AS VARCHAR), transferenciabemid
    FROM tr
    UNION ALL
    SELECT 3, codigo_pat_mov, empresa_mov, tipo_mov, data_mov, valor_mov, codigo_cpl_mov, NULL, NULL, NULL, NULL,
           depreciacao_mov, NULL
    FROM rv
), led AS (
    SELECT row_number() OVER (ORDER BY slice, CASE WHEN slice = 2 THEN NULL ELSE data_mov END NULLS FIRST,
                                       transferenciabemid NULLS FIRST, codigo_pat_mov NULLS FIRST,
                                       valor_mov NULLS FIRST) AS codigo_mov, *
    FROM events
), firstloc AS (
    SELECT codigo_pat_mov, arg_min(unid_ant, codigo_mov) AS u, arg_min(subunid_ant, codigo_mov) AS p
    FROM led WHERE tipo_mov IN ('T', 'P') AND unid_ant IS NOT NULL AND subunid_ant IS NOT NULL GROUP BY 1
), firstacc AS (
    SELECT codigo_pat_mov, arg_min(codigo_cpl_ant_mov, codigo_mov) AS a
    FROM led WHERE tipo_mov IN ('T', 'P') AND codigo_cpl_ant_mov IS NOT NULL GROUP BY 1
), backfill AS (
    SELECT r.codigo_pat, coalesce(l.codigo_set, r.codigo_set_pat) AS codigo_set_pat, r.codigo_set_atu_pat,
           coalesce(fa.a, r.codigo_cpl_pat) AS codigo_cpl_pat
    FROM reg r
    LEFT JOIN firstloc fl ON fl.codigo_pat_mov = r.codigo_pat
    LEFT JOIN loc l ON l.unidade = fl.u AND l.destino = fl.p
    LEFT JOIN firstacc fa ON fa.codigo_pat_mov = r.codigo_pat
), led_back AS (
    SELECT d.codigo_mov, d.codigo_mov AS hash_sinc, d.codigo_pat_mov, d.empresa_mov, d.tipo_mov, d.data_mov, d.valor_mov,
           CASE WHEN d.tipo_mov = 'A' THEN b.codigo_cpl_pat ELSE d.codigo_cpl_mov END AS codigo_cpl_mov,
           d.codigo_cpl_ant_mov,
           CASE WHEN d.tipo_mov = 'A' THEN b.codigo_set_pat ELSE d.codigo_set_mov END AS codigo_set_mov,
           d.unid_ant, d.subunid_ant, d.depreciacao_mov
    FROM led d LEFT JOIN backfill b ON d.tipo_mov = 'A' AND b.codigo_pat = d.codigo_pat_mov
), per_asset AS (
    SELECT codigo_pat_mov, sum(valor_mov) AS v,
           (max({'id': codigo_mov, 'd': data_mov}) FILTER (WHERE tipo_mov = 'R')).d AS rev_date,
           (max({'id': codigo_mov, 'c': codigo_cpl_mov}) FILTER (WHERE tipo_mov = 'P')).c AS p_account,
           count(*) FILTER (WHERE tipo_mov = 'P') AS n_p
    FROM led GROUP BY 1
), state AS (
    SELECT r.codigo_pat, CAST(coalesce(pa.v, r.valatu_pat) AS DECIMAL(38,4)) AS valatu_pat, pa.rev_date AS dtlan_rev,
           CASE WHEN pa.n_p > 0 THEN pa.p_account ELSE b.codigo_cpl_pat END AS codigo_cpl_pat,
           CAST(NULL AS DATE) AS dtbai_pat, CAST(NULL AS INTEGER) AS codigo_bai_pat
    FROM reg r JOIN backfill b ON b.codigo_pat = r.codigo_pat LEFT JOIN per_asset pa ON pa.codigo_pat_mov = r.codigo_pat
)
SELECT * FROM state
