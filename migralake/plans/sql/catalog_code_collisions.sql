-- Catalogue codes held by two or more materials.
WITH numbered AS (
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
)
SELECT cadpro, count(*) AS n_materials, min(codreduz) AS first_codreduz, max(codreduz) AS last_codreduz,
       count(DISTINCT path) AS n_paths
FROM full_cat WHERE cadpro IS NOT NULL
GROUP BY cadpro HAVING count(*) >= 2
