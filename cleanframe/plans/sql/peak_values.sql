SELECT max(total_laid_off) AS max_total_laid_off,
       max(percentage_laid_off) AS max_percentage_laid_off
FROM layoffs_clean
