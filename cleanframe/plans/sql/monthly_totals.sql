SELECT strftime("date", '%Y-%m') AS month, sum(total_laid_off)::BIGINT AS layoffs_per_month
FROM layoffs_clean
WHERE "date" IS NOT NULL
GROUP BY 1
ORDER BY 1
