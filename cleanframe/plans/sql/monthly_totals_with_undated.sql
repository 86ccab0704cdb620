SELECT strftime("date", '%Y-%m') AS months, sum(total_laid_off)::BIGINT AS monthly_layoffs
FROM layoffs_clean
GROUP BY 1
ORDER BY 1 NULLS FIRST
