-- Per bidder, the label and end date of its best agreement and the tender's best end date.
WITH a AS (
    SELECT *, row_number() OVER (ORDER BY ataregprecoano NULLS FIRST, ataregprecoata NULLS FIRST, ataregprecodatatermino NULLS FIRST, registroid) AS best
    FROM documento WHERE registro = 'ataregistropreco'
)
SELECT b.numlic, b.codif,
       (SELECT max_by(CAST(ataregprecoata AS VARCHAR) || '/' || CAST(ataregprecoano AS VARCHAR), best) FROM a
        WHERE ataregprecoforprocessoid = b.numlic AND ataregprecofornecedorid = b.codif AND ataregprecoata IS NOT NULL AND ataregprecoano IS NOT NULL) AS controle_ata_rp,
       (SELECT max_by(ataregprecodatatermino, best) FROM a
        WHERE ataregprecoforprocessoid = b.numlic AND ataregprecofornecedorid = b.codif AND ataregprecodatatermino IS NOT NULL) AS dtprazo,
       (SELECT max_by(ataregprecodatatermino, best) FROM a WHERE ataregprecoforprocessoid = b.numlic AND ataregprecodatatermino IS NOT NULL) AS dtprazo_doc
FROM {tender_bidders} b
