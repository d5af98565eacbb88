-- Revaluation events: parsed new value minus parsed old value.
WITH rows AS (
    SELECT DISTINCT h.* FROM incorporacaohistorico h
    WHERE h.incorporacaohistoricoacao = 10
      AND h.incorporacaoid IN (SELECT incorporacaoid FROM incorporacao)
), parsed AS (
    SELECT r.*, CASE WHEN regexp_full_match(replace(replace(trim(r.incorporacaohistoricode), '.', ''), ',', '.'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
            THEN CAST(replace(replace(trim(r.incorporacaohistoricode), '.', ''), ',', '.') AS DECIMAL(38,4)) END AS de,
           CASE WHEN regexp_full_match(replace(replace(trim(r.incorporacaohistoricopara), '.', ''), ',', '.'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
            THEN CAST(replace(replace(trim(r.incorporacaohistoricopara), '.', ''), ',', '.') AS DECIMAL(38,4)) END AS para
    FROM rows r
)
SELECT p.incorporacaoid AS codigo_pat_mov, i.incorpgestoraid AS empresa_mov, 'R' AS tipo_mov,
       p.incorporacaohistoricodata AS data_mov, CAST(p.para - p.de AS DECIMAL(38,4)) AS valor_mov,
       CAST(237110301 AS BIGINT) AS codigo_cpl_mov, 'N' AS depreciacao_mov
FROM parsed p JOIN incorporacao i ON i.incorporacaoid = p.incorporacaoid
WHERE p.de IS NOT NULL AND p.para IS NOT NULL
