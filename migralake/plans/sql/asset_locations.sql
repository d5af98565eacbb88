-- Gap-free location codes for (unit, place) pairs holding an asset.
SELECT row_number() OVER (ORDER BY unidade, destino) AS codigo_set, unidade, destino
    FROM (SELECT DISTINCT incorpundorcid AS unidade, incorporacaodestinoid AS destino
          FROM incorporacao
          WHERE incorpundorcid IS NOT NULL AND incorporacaodestinoid IS NOT NULL) p
