-- One transfer (T) or account-change (P) event per transferred asset.
WITH loc AS (
    SELECT row_number() OVER (ORDER BY unidade, destino) AS codigo_set, unidade, destino
    FROM (SELECT DISTINCT incorpundorcid AS unidade, incorporacaodestinoid AS destino
          FROM incorporacao
          WHERE incorpundorcid IS NOT NULL AND incorporacaodestinoid IS NOT NULL) p
)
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
