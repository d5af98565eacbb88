-- Awards after contract amendments.
WITH lines AS (
    SELECT DISTINCT * FROM itemcompra
), pl AS (
    SELECT p.pedidocompraforprocessoid AS numlic,
           coalesce(l.itemcompranumitemseq, l.itemcompraordem) AS item,
           CASE WHEN l.itemcompraloteid IS NULL THEN NULL ELSE (CASE WHEN length(CAST(l.itemcompraloteid AS VARCHAR)) >= 8 THEN CAST(l.itemcompraloteid AS VARCHAR) ELSE lpad(CAST(l.itemcompraloteid AS VARCHAR), 8, '0') END) END AS lotelic,
           pr.itemcomprapropfornecedorid AS codif, l.itemcompramaterialid AS codreduz, l.itemcompraorigem,
           l.itemcompraquantidade AS q, pr.itemcomprapropvalorunitario AS price, pr.itemcomprapropvalortotal AS total
    FROM itemcompraproposta pr
    JOIN lines l ON l.itemcompraid = pr.itemcompraid AND l.itemcompraversao = pr.itemcompraversao
    JOIN pedidocompra p ON p.pedidocompraid = l.itemcomprapedidoid AND p.pedidocompraversao = l.itemcomprapedidoversao
    WHERE p.pedidocompraforprocessoid IS NOT NULL
), dlines AS (
    SELECT DISTINCT * FROM itemcompra
), demand_src AS (
    SELECT p.pedidocompraugid AS ugid,
           coalesce(p.pedidocompracotacaoid, p.pedidocompraid) AS id_ant,
           CASE WHEN p.pedidocompracotacaoid IS NOT NULL THEN 'S' ELSE 'N' END AS flg_cotacao,
           l.itemcompraordem AS item, l.itemcompramaterialid AS codreduz,
           coalesce(p.pedidocompraunidorcid, 0) AS codccusto, p.pedidocompraforprocessoid,
           l.itemcompraquantidade
    FROM dlines l JOIN pedidocompra p ON p.pedidocompraid = l.itemcomprapedidoid AND p.pedidocompraversao = l.itemcompraversao
    WHERE l.itemcompraorigem = 1 AND l.itemcompramaterialid IS NOT NULL
), demand AS (
    SELECT ugid, id_ant, flg_cotacao, item, codreduz, codccusto, pedidocompraforprocessoid
    FROM demand_src GROUP BY ugid, id_ant, flg_cotacao, item, codreduz, codccusto, pedidocompraforprocessoid
), linked AS (
    SELECT s.numlic, s.lotelic, s.item, d.item AS item_dem, s.codreduz, d.codccusto,
           coalesce(s.q, 0) AS q, coalesce(s.price, 0) AS price, coalesce(s.total, 0) AS total
    FROM pl s LEFT JOIN demand d ON d.pedidocompraforprocessoid = s.numlic AND d.codreduz = s.codreduz
    WHERE s.codreduz IS NOT NULL AND s.itemcompraorigem <> 4
), tgrouped AS (
    SELECT numlic, lotelic, item, item_dem, codreduz, min(codccusto) AS codccusto,
           CAST(sum(q) AS DECIMAL(38,4)) AS quan, CAST(avg(price) AS DECIMAL(38,8)) AS vaun,
           CAST(sum(total) AS DECIMAL(38,4)) AS vato
    FROM (SELECT DISTINCT * FROM linked) x
    GROUP BY numlic, lotelic, item, item_dem, codreduz
), titems AS (
    SELECT numlic, item, lotelic, item_dem, codreduz, codccusto, quan, vaun, vato
    FROM (SELECT *, row_number() OVER (PARTITION BY numlic, item
                                       ORDER BY item_dem NULLS FIRST, lotelic NULLS FIRST, codreduz NULLS FIRST,
                                                codccusto NULLS FIRST, quan NULLS FIRST, vaun NULLS FIRST,
                                                vato NULLS FIRST) AS r
          FROM tgrouped) g
    WHERE r = 1
), pcoll AS (
    SELECT DISTINCT codif, numlic, lotelic, item AS itemp, q, price AS vaun1, total FROM pl
), pgrouped AS (
    SELECT codif, numlic, lotelic, itemp, vaun1, CAST(sum(q) AS DECIMAL(38,4)) AS quan1,
           CAST(sum(total) AS DECIMAL(38,4)) AS vato1
    FROM pcoll GROUP BY codif, numlic, lotelic, itemp, vaun1
), props AS (
    SELECT codif, numlic, itemp, itemp AS item, lotelic, 1 AS sessao, quan1, vaun1, vato1, 'C' AS status, 1 AS subem
    FROM (SELECT *, row_number() OVER (PARTITION BY numlic, itemp, codif
                                       ORDER BY vaun1 NULLS FIRST, lotelic NULLS FIRST, quan1 NULLS FIRST,
                                                vato1 NULLS FIRST) AS r
          FROM pgrouped) g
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
), numbered AS (
    SELECT m.*, h.hierarquiaconcatniveis AS path,
           row_number() OVER (PARTITION BY h.hierarquiaconcatniveis ORDER BY m.materialid) AS n
    FROM material m JOIN hierarquia h ON m.materialhierarquiaid = h.hierarquiaid
), coded AS (
    SELECT *, '0' || substring(path, 1, 2) AS grupo, '0' || substring(path, 4, 2) AS s,
           CAST(n AS VARCHAR) AS d
    FROM numbered
), cat AS (
    SELECT materialid AS codreduz, path, s AS subgrupo_base, grupo,
           CASE WHEN n < 1000 THEN s WHEN n < 10000 THEN '9' || substring(d, 1, 1) || substring(s, 3, 1)
                ELSE substring(d, 1, 2) || substring(s, 3, 1) END AS subgrupo,
           CASE WHEN n < 1000 THEN lpad(d, 3, '0') WHEN n < 10000 THEN right(d, 3)
                ELSE substring(d, 3) END AS codigo,
           materialdescricao AS disc1,
           CASE WHEN materialcaract IS NULL OR materialcaract = '' THEN materialconciddesc ELSE materialcaract END AS descr1,
           CASE materialtipo WHEN 2 THEN 'S' WHEN 1 THEN 'C' ELSE 'P' END AS tipopro,
           CASE WHEN materialsituacao = 'A' THEN 'N' ELSE 'S' END AS ocultar
    FROM coded
), full_cat AS (
    SELECT *, grupo || '.' || subgrupo || '.' || codigo AS cadpro FROM cat
), closed AS (
    SELECT DISTINCT numlic, item FROM titems WHERE numlic IN (SELECT numlic FROM tend WHERE comp = 3)
), aw0 AS (
    SELECT b.numlic, b.item, b.codif, coalesce(c.cadpro, '') AS cadpro, d.codreduz, d.codccusto, b.vaun1,
           CASE WHEN b.vaun1 IS NULL OR b.vaun1 = 0 THEN CAST(0 AS DECIMAL(18,4))
                ELSE CAST((CAST(sign(b.vato1) * sign(b.vaun1) * ((2 * abs(CAST(b.vato1 * 10000 AS HUGEINT)) * 100 + abs(CAST(b.vaun1 * 10000 AS HUGEINT))) // (2 * abs(CAST(b.vaun1 * 10000 AS HUGEINT)))) AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(10,2))) AS DECIMAL(18,4)) END AS quan1
    FROM props b
    JOIN titems d ON d.numlic = b.numlic AND d.item = b.item
    LEFT JOIN full_cat c ON c.codreduz = d.codreduz
    WHERE b.subem = 1 AND EXISTS (SELECT 1 FROM closed s WHERE s.numlic = b.numlic AND s.item = b.item)
), aw AS (
    SELECT numlic, item, codif, cadpro, codreduz, codccusto, quan1, vaun1,
           CASE WHEN vaun1 IS NULL OR vaun1 = 0 THEN CAST(0 AS DECIMAL(18,4))
                ELSE CAST(round(quan1 * vaun1, 4) AS DECIMAL(18,4)) END AS vato1
    FROM aw0
), amend_lines AS (
    SELECT p.pedidocompraforprocessoid AS numlic, l.itemcompramaterialid AS codreduz,
           coalesce(l.itemcompraaditivoqtde, 0) AS dq,
           coalesce(l.itemcompraaditivoqtde, 0) * coalesce(l.itemcompraaditivovalorunitario, 0) AS dv
    FROM (SELECT DISTINCT * FROM itemcompra) l
    JOIN pedidocompra p ON p.pedidocompraid = l.itemcomprapedidoid AND p.pedidocompraversao = l.itemcomprapedidoversao
    WHERE l.itemcompraaditivoid IS NOT NULL AND l.itemcompramaterialid IS NOT NULL
      AND p.pedidocompraforprocessoid IS NOT NULL
), deltas AS (
    SELECT numlic, codreduz, sum(dq) AS dq, sum(dv) AS dv FROM amend_lines GROUP BY numlic, codreduz
), amended AS (
    SELECT a.*,
           CAST(CASE WHEN d.numlic IS NULL THEN a.quan1 ELSE a.quan1 + d.dq END AS DECIMAL(38,4)) AS qtdadt,
           CAST(CASE WHEN d.numlic IS NULL THEN a.vato1 ELSE a.vato1 + d.dv END AS DECIMAL(38,4)) AS vatoadt
    FROM aw a LEFT JOIN deltas d ON d.numlic = a.numlic AND d.codreduz = a.codreduz
), amended_full AS (
    SELECT a.*, CAST(CASE WHEN NOT EXISTS (SELECT 1 FROM deltas d WHERE d.numlic = a.numlic AND d.codreduz = a.codreduz)
                     THEN a.vaun1
                     WHEN qtdadt = 0 THEN NULL ELSE (CAST(sign(vatoadt) * sign(qtdadt) * ((2 * abs(CAST(vatoadt * 10000 AS HUGEINT)) * 10000 + abs(CAST(qtdadt * 10000 AS HUGEINT))) // (2 * abs(CAST(qtdadt * 10000 AS HUGEINT)))) AS DECIMAL(38,0)) * CAST(0.0001 AS DECIMAL(10,4))) END
                AS DECIMAL(38,4)) AS vaunadt
    FROM amended a
), latest AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY numlic ORDER BY versao DESC) AS r FROM tend) t WHERE r = 1
)
SELECT numlic, item, codif, qtdadt, vaunadt, vatoadt FROM amended_full
