-- Folded names held by two or more persons.
WITH folded AS (
    SELECT pessoaid,
           nullif(trim(regexp_replace(upper(strip_accents(nfc_normalize(pessoanome))), '\s+', ' ', 'g')), '') AS nome
    FROM pessoa
)
SELECT nome AS nome_normalizado, count(*) AS n_ids, min(pessoaid) AS min_id, max(pessoaid) AS max_id
FROM folded WHERE nome IS NOT NULL GROUP BY 1 HAVING count(*) >= 2
