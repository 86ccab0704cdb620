SELECT min(country) AS country, "date", sum(total_laid_off)::BIGINT AS layoffs_per_day
FROM layoffs_clean
GROUP BY lower(strip_accents(country)), "date"
ORDER BY country NULLS FIRST, "date" NULLS FIRST
