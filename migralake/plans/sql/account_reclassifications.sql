-- Book value moved between accounts by asset transfers, with old and new account by name.
WITH events AS (
    SELECT codigo_pat_mov, data_mov, valor_mov FROM {asset_acquisitions} a
    UNION ALL SELECT codigo_pat_mov, data_mov, valor_mov FROM {asset_revaluations} r
    UNION ALL SELECT codigo_pat_mov, data_mov, valor_mov FROM {asset_depreciation} d
    UNION ALL SELECT codigo_pat_mov, data_mov, valor_mov FROM {asset_disposals} b
), moves AS (
    SELECT DISTINCT empresa_mov, data_mov, codigo_cpl_ant_mov AS f, codigo_cpl_mov AS t, codigo_pat_mov AS asset FROM {asset_transfers} x
    WHERE codigo_pat_mov IN (SELECT incorporacaoid FROM incorporacao) AND codigo_cpl_mov IS NOT NULL AND codigo_cpl_ant_mov IS DISTINCT FROM codigo_cpl_mov
), valued AS (
    SELECT m.empresa_mov, m.data_mov, m.f, m.t, m.asset, sum(coalesce(e.valor_mov, 0)) AS v
    FROM moves m JOIN events e ON e.codigo_pat_mov = m.asset AND (e.data_mov IS NULL OR m.data_mov IS NULL OR e.data_mov <= m.data_mov) GROUP BY ALL
    UNION ALL
    SELECT empresa_mov, data_mov, f, t, asset, 0 FROM moves
)
SELECT v.empresa_mov AS empresa, v.data_mov, v.f AS from_account, v.t AS to_account, a.contacontabildescricao AS from_name, b.contacontabildescricao AS to_name,
       count(DISTINCT asset) AS n_assets, sum(v.v) AS valor
FROM valued v LEFT JOIN cadastro a ON a.registro = 'contacontabil' AND a.registroid = v.f LEFT JOIN cadastro b ON b.registro = 'contacontabil' AND b.registroid = v.t
GROUP BY ALL
