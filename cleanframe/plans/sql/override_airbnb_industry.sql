SELECT * REPLACE (CASE WHEN lower(strip_accents(company)) = 'airbnb' THEN 'Travel'
                       ELSE industry END AS industry)
FROM layoffs_raw
