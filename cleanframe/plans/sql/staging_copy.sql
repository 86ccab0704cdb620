SELECT * FROM layoffs_raw
