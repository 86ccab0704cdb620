SELECT * REPLACE (CASE WHEN starts_with(lower(strip_accents(industry)), 'crypto') THEN 'Crypto'
                       ELSE industry END AS industry)
FROM layoffs_raw
