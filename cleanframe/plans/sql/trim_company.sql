SELECT * REPLACE (trim(company, ' ') AS company) FROM layoffs_raw
