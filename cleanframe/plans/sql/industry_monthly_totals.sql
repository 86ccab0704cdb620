SELECT min(industry) AS industry, strftime("date", '%Y-%m') AS month,
       sum(total_laid_off)::BIGINT AS total_layoffs
FROM layoffs_clean
GROUP BY lower(strip_accents(industry)), strftime("date", '%Y-%m')
ORDER BY industry NULLS FIRST, month NULLS FIRST
