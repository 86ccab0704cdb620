SELECT year("date")::INTEGER AS years, sum(total_laid_off)::BIGINT AS total_layoffs
FROM layoffs_clean
GROUP BY 1
ORDER BY 1 NULLS FIRST
