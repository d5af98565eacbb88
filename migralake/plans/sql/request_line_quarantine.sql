-- Request lines with the first failing rule, 'repeat' for extra copies, else 'ok'.
WITH checked AS (
    SELECT i.*,
           CASE WHEN NOT EXISTS (SELECT 1 FROM pedidocompra p WHERE p.pedidocompraid = i.itemcomprapedidoid
                                  AND p.pedidocompraversao = i.itemcomprapedidoversao) THEN 'orphan_request'
                WHEN i.itemcompramaterialid IS NULL THEN 'null_material'
                WHEN NOT EXISTS (SELECT 1 FROM material m WHERE m.materialid = i.itemcompramaterialid) THEN 'unknown_material'
                WHEN i.itemcompraquantidade IS NULL THEN 'null_quantity'
                WHEN i.itemcompraquantidade = 0 THEN 'zero_quantity' END AS rule
    FROM itemcompra i
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY itemcompraid, itemcompraversao, itemcomprapedidoid,
                                 itemcomprapedidoversao, itemcompraordem, itemcompranumitemseq, itemcompramaterialid,
                                 itemcompraquantidade, itemcompraorigem, itemcompratipocota, itemcompraloteid,
                                 itemcompraaditivoid, itemcompraaditivoqtde, itemcompraaditivovalorunitario) AS copy
    FROM checked
)
SELECT itemcompraid, itemcompraversao,
       coalesce(rule, CASE WHEN copy = 1 THEN 'ok' ELSE 'repeat' END) AS reason,
       coalesce(rule, CASE WHEN copy = 1 THEN 'ok' ELSE 'repeat' END) = 'ok' AS good
FROM ranked
