SELECT country, rtrim(country, '.') AS trimmed
FROM (SELECT min(country) AS country FROM layoffs_raw GROUP BY lower(strip_accents(country)))
ORDER BY 1 NULLS FIRST
