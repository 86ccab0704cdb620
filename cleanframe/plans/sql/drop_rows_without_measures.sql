SELECT * FROM layoffs_raw WHERE total_laid_off IS NOT NULL OR percentage_laid_off IS NOT NULL
