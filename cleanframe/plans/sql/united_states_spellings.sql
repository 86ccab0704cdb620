SELECT min(country) AS country
FROM layoffs_raw
WHERE starts_with(lower(strip_accents(country)), 'united states')
GROUP BY lower(strip_accents(country))
ORDER BY 1
