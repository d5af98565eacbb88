-- The supplier register plus one placeholder after the largest id.
SELECT pessoaid AS codif, substring(pessoanome, 1, 70) AS nome FROM pessoa
UNION ALL
SELECT coalesce(max(pessoaid), 0) + 1, 'CONVERSÃO' FROM pessoa
