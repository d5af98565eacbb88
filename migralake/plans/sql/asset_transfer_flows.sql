-- Asset moves between budget units per year.
SELECT year(h.transferenciabemdata) AS year, it.transferbemitemanterundorcid AS from_unit,
       h.transferenciabemunidorcid AS to_unit, count(*) AS n_moves, count(DISTINCT it.transfbemitemincorporacaoid) AS n_assets
FROM transferenciabemitem it JOIN transferenciabem h ON h.transferenciabemid = it.transferenciabemid
WHERE h.transferenciabemunidorcid IS NOT NULL OR h.transferenciabemdestinoid IS NOT NULL
GROUP BY 1, 2, 3
