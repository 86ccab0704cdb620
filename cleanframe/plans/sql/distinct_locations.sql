SELECT min(location) AS location
FROM layoffs_raw
GROUP BY lower(strip_accents(location))
ORDER BY 1 NULLS FIRST
