-- Tenders per tenant, year, modality and status class (highest versions).
WITH tend AS (
    SELECT forprocessoid AS numlic, forprocessoversao AS versao, forprocessougid AS ugid, modalidade,
           CASE modalidade WHEN 'DI01' THEN 1 WHEN 'CC02' THEN 2 WHEN 'TOM3' THEN 3 WHEN 'CON4' THEN 4 WHEN 'IN01' THEN 5
                WHEN 'LEIL' THEN 6 WHEN 'CS01' THEN 7 WHEN 'PP01' THEN 8 WHEN 'PE01' THEN 9 END AS codmod,
           comp, CASE WHEN comp = 3 THEN 'S' ELSE 'N' END AS liberacompra,
           forprocessonumero AS numpro,
           CASE WHEN forprocessoano IS NULL THEN NULL
                ELSE (CASE WHEN forprocessonumero IS NOT NULL THEN (CASE WHEN length(CAST(forprocessonumero AS VARCHAR)) >= 6 THEN CAST(forprocessonumero AS VARCHAR) ELSE lpad(CAST(forprocessonumero AS VARCHAR), 6, '0') END) ELSE (CASE WHEN length(CAST(forprocessoid AS VARCHAR)) >= 5 THEN CAST(forprocessoid AS VARCHAR) ELSE lpad(CAST(forprocessoid AS VARCHAR), 5, '0') END) END)
                     || '/' || CAST(forprocessoano % 2000 AS VARCHAR) END AS proclic,
           forprocessoano AS anomod,
           CASE WHEN forprocessoobraid IS NOT NULL THEN 'S' ELSE 'N' END AS obra,
           CASE WHEN forprocessoregistropreco = 'S' THEN 'S' ELSE 'N' END AS registropreco,
           forprocessodata AS dtpub, forprocessodatafimcred AS dtenc, forprocessocotacaoid AS cotacaoid
    FROM (SELECT *,
                 CASE forprocessomodalidadeid WHEN 670 THEN 'IN01' WHEN 671 THEN 'DI01' WHEN 678 THEN 'DI01'
                      WHEN 681 THEN 'DI01' WHEN 672 THEN 'CC02' WHEN 673 THEN 'TOM3' WHEN 674 THEN 'CON4'
                      WHEN 675 THEN 'CON4' WHEN 676 THEN 'PE01' WHEN 677 THEN 'PP01' WHEN 679 THEN 'LEIL'
                      WHEN 680 THEN 'CS01' END AS modalidade,
                 CASE WHEN forprocessosituacao = 2 THEN 1
                      WHEN forprocessosituacao IN (3, 8, 10, 11, 13, 14, 16) THEN 3
                      WHEN forprocessosituacao IN (5, 6) THEN 4 WHEN forprocessosituacao = 12 THEN 5
                      WHEN forprocessosituacao = 4 THEN 6 WHEN forprocessosituacao = 7 THEN 7
                      WHEN forprocessosituacao = 9 THEN 8 ELSE 0 END AS comp
          FROM formalizacaoprocesso) f
), latest AS (
    SELECT t.*, f.forprocessovalorestimado
    FROM (SELECT *, row_number() OVER (PARTITION BY numlic ORDER BY versao DESC) AS r FROM tend) t
    JOIN formalizacaoprocesso f ON f.forprocessoid = t.numlic AND f.forprocessoversao = t.versao
    WHERE r = 1
)
SELECT ugid, anomod, modalidade, comp, count(*) AS n_tenders,
       CAST(coalesce(sum(forprocessovalorestimado), 0) AS DECIMAL(38,4)) AS estimated
FROM latest GROUP BY 1, 2, 3, 4
