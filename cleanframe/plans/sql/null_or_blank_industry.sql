SELECT * FROM layoffs_raw WHERE industry IS NULL OR industry = ''
