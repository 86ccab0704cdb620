SELECT "date", sum(total_laid_off)::BIGINT AS layoffs_per_day
FROM layoffs_clean
WHERE lower(strip_accents(country)) = 'united states'
GROUP BY "date"
ORDER BY "date" NULLS FIRST
