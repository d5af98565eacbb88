-- Quotation headers with the id and process number of the tender they became.
WITH cand AS (
    SELECT p.pedidocompraugid AS ugid, p.pedidocompraid, p.pedidocompraversao, p.pedidocompradata,
           'N' AS flg_cotacao,
           '9' || (CASE WHEN length(CAST(n AS VARCHAR)) >= 4 THEN CAST(n AS VARCHAR) ELSE lpad(CAST(n AS VARCHAR), 4, '0') END) AS num,
           p.pedidocompraid AS id_ant, p.pedidocompraano AS ano, p.pedidocompraforprocessoid AS numlic,
           CASE WHEN p.pedidocompraforprocessoid IS NOT NULL THEN 'EC' WHEN p.pedidocomprasituacao = 2 THEN 'AB'
                WHEN p.pedidocomprasituacao = 3 THEN 'AP' ELSE 'CA' END AS status,
           CASE WHEN p.pedidocompraforprocessoid IS NOT NULL THEN 'S' ELSE 'N' END AS liberado,
           coalesce(p.pedidocompraunidorcid, 0) AS codccusto
    FROM (SELECT *, row_number() OVER (PARTITION BY pedidocompraugid, pedidocompraano
                                       ORDER BY pedidocompradata ASC NULLS LAST, pedidocompraid, pedidocompraversao) AS n
          FROM pedidocompra WHERE pedidocompracotacaoid IS NULL) p
    UNION ALL
    SELECT p.pedidocompraugid, p.pedidocompraid, p.pedidocompraversao, p.pedidocompradata, 'S',
           CASE WHEN length(CAST(p.pedidocompracotacaoid AS VARCHAR)) >= 5 THEN CAST(p.pedidocompracotacaoid AS VARCHAR)
                ELSE lpad(CAST(p.pedidocompracotacaoid AS VARCHAR), 5, '0') END,
           p.pedidocompracotacaoid, p.pedidocompraano, CAST(NULL AS BIGINT),
           CASE WHEN p.pedidocomprasituacao = 2 THEN 'EC' ELSE 'CA' END,
           CASE WHEN p.pedidocompraforprocessoid IS NOT NULL THEN 'S' ELSE 'N' END,
           coalesce(p.pedidocompraunidorcid, 0)
    FROM pedidocompra p WHERE p.pedidocompracotacaoid IS NOT NULL
), keyed AS (
    SELECT *, CASE WHEN ano IS NULL THEN NULL ELSE num || '/' || CAST(ano % 2000 AS VARCHAR) END AS numorc FROM cand
), headers AS (
    SELECT ugid, numorc, pedidocompraid AS id_cadorc, pedidocompraversao, flg_cotacao, id_ant, num, ano, numlic,
           status, liberado, codccusto
    FROM (SELECT *, row_number() OVER (PARTITION BY ugid, numorc
                                       ORDER BY pedidocompradata DESC NULLS FIRST, pedidocompraid, pedidocompraversao) AS r
          FROM keyed WHERE numorc IS NOT NULL) k
    WHERE r = 1
), tend AS (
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
), best AS (
    SELECT ugid, cotacaoid, arg_max(numlic, (numlic, versao)) AS numlic,
           max_by({'p': proclic}, (numlic, versao)).p AS proclic
    FROM tend WHERE cotacaoid IS NOT NULL GROUP BY ugid, cotacaoid
)
SELECT h.ugid, h.numorc, h.id_cadorc,
       CASE WHEN b.cotacaoid IS NOT NULL THEN b.numlic ELSE h.numlic END AS numlic,
       CASE WHEN b.cotacaoid IS NOT NULL THEN b.proclic END AS proclic
FROM headers h LEFT JOIN best b ON h.flg_cotacao = 'S' AND b.ugid = h.ugid AND b.cotacaoid = h.id_ant
