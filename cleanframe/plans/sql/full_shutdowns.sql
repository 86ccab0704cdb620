SELECT *
FROM layoffs_clean
WHERE try_cast(percentage_laid_off AS DECIMAL(28, 18)) = 1
ORDER BY total_laid_off DESC NULLS LAST
