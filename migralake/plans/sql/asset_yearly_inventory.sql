-- Where each asset was at each year's end, under which account and at what value.
WITH years AS (
    SELECT DISTINCT year(dtaq_pat) AS ano FROM {asset_register} r WHERE dtaq_pat IS NOT NULL
), held AS (
    SELECT y.ano, make_date(y.ano, 12, 31) AS day, r.codigo_pat, r.empresa FROM {asset_register} r JOIN years y ON r.dtaq_pat IS NULL OR year(r.dtaq_pat) <= y.ano
    WHERE NOT EXISTS (SELECT 1 FROM {asset_disposals} d WHERE d.codigo_pat_mov = r.codigo_pat AND d.data_mov <= make_date(y.ano, 12, 31))
), events AS (
    SELECT codigo_pat_mov, data_mov, valor_mov FROM {asset_acquisitions} a
    UNION ALL SELECT codigo_pat_mov, data_mov, valor_mov FROM {asset_revaluations} r
    UNION ALL SELECT codigo_pat_mov, data_mov, valor_mov FROM {asset_depreciation} d
), worth AS (
    SELECT h.ano, h.codigo_pat, sum(coalesce(e.valor_mov, 0)) AS valor FROM held h JOIN events e ON e.codigo_pat_mov = h.codigo_pat AND (e.data_mov IS NULL OR e.data_mov <= h.day)
    GROUP BY ALL
), moves AS (
    SELECT i.transfbemitemincorporacaoid AS asset, t.transferenciabemdata AS day, row_number() OVER (ORDER BY t.transferenciabemdata, t.transferenciabemid) AS n,
           t.transferenciabemunidorcid AS unit, t.transferenciabemdestinoid AS place, t.transferenciabemctactbid AS account,
           i.transferbemitemanterundorcid AS old_unit, i.transferbemitemanterdestinoid AS old_place, i.transferbemitemantercontacontabilid AS old_account
    FROM transferenciabemitem i JOIN transferenciabem t ON t.transferenciabemid = i.transferenciabemid WHERE t.transferenciabemdata IS NOT NULL
), now AS (
    SELECT h.ano, h.codigo_pat,
           arg_max(struct_pack(u := m.unit, p := m.place), m.n) FILTER (WHERE m.day <= h.day AND (m.unit IS NOT NULL OR m.place IS NOT NULL)) AS new_pair,
           arg_min(struct_pack(u := m.old_unit, p := m.old_place), m.n) FILTER (WHERE m.old_unit IS NOT NULL AND m.old_place IS NOT NULL) AS old_pair,
           arg_max(m.account, m.n) FILTER (WHERE m.day <= h.day AND m.account IS NOT NULL) AS account,
           arg_min(m.old_account, m.n) FILTER (WHERE m.old_account IS NOT NULL) AS old_account
    FROM held h JOIN moves m ON m.asset = h.codigo_pat GROUP BY ALL
)
SELECT h.ano, h.codigo_pat, h.empresa, coalesce(n.new_pair, n.old_pair, struct_pack(u := i.incorpundorcid, p := i.incorporacaodestinoid)).u AS unit,
       coalesce(n.new_pair, n.old_pair, struct_pack(u := i.incorpundorcid, p := i.incorporacaodestinoid)).p AS place,
       coalesce(n.account, n.old_account, i.incorpcontacontabilid) AS account, coalesce(w.valor, 0) AS valor
FROM held h JOIN incorporacao i ON i.incorporacaoid = h.codigo_pat
LEFT JOIN now n ON n.ano = h.ano AND n.codigo_pat = h.codigo_pat LEFT JOIN worth w ON w.ano = h.ano AND w.codigo_pat = h.codigo_pat
