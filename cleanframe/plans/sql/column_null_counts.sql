SELECT column_name, nulls, blanks, total AS "rows"
FROM (
    SELECT 'company' AS column_name, count(*) FILTER (WHERE company IS NULL) AS nulls,
           count(*) FILTER (WHERE company = '') AS blanks, count(*) AS total FROM layoffs_raw
    UNION ALL SELECT 'location', count(*) FILTER (WHERE location IS NULL),
           count(*) FILTER (WHERE location = ''), count(*) FROM layoffs_raw
    UNION ALL SELECT 'industry', count(*) FILTER (WHERE industry IS NULL),
           count(*) FILTER (WHERE industry = ''), count(*) FROM layoffs_raw
    UNION ALL SELECT 'total_laid_off', count(*) FILTER (WHERE total_laid_off IS NULL),
           NULL, count(*) FROM layoffs_raw
    UNION ALL SELECT 'percentage_laid_off', count(*) FILTER (WHERE percentage_laid_off IS NULL),
           count(*) FILTER (WHERE percentage_laid_off = ''), count(*) FROM layoffs_raw
    UNION ALL SELECT 'date', count(*) FILTER (WHERE "date" IS NULL),
           count(*) FILTER (WHERE "date" = ''), count(*) FROM layoffs_raw
    UNION ALL SELECT 'stage', count(*) FILTER (WHERE stage IS NULL),
           count(*) FILTER (WHERE stage = ''), count(*) FROM layoffs_raw
    UNION ALL SELECT 'country', count(*) FILTER (WHERE country IS NULL),
           count(*) FILTER (WHERE country = ''), count(*) FROM layoffs_raw
    UNION ALL SELECT 'funds_raised_millions', count(*) FILTER (WHERE funds_raised_millions IS NULL),
           NULL, count(*) FROM layoffs_raw
)
