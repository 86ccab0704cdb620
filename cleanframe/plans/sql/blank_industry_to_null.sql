SELECT * REPLACE (nullif(industry, '') AS industry) FROM layoffs_raw
