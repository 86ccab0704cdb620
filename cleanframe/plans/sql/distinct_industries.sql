SELECT min(industry) AS industry
FROM layoffs_raw
GROUP BY lower(strip_accents(industry))
ORDER BY 1 NULLS FIRST
