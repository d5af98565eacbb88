-- Revaluation history rows whose amounts do not parse, with the failing side.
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
SELECT incorporacaoid, incorporacaohistoricodata, incorporacaohistoricode, incorporacaohistoricopara,
       CASE WHEN de IS NULL AND para IS NULL THEN 'both' WHEN de IS NULL THEN 'de' ELSE 'para' END AS reason
FROM parsed
WHERE de IS NULL OR para IS NULL
