SELECT * REPLACE (CASE WHEN starts_with(lower(strip_accents(country)), 'united states')
                       THEN rtrim(country, '.') ELSE country END AS country)
FROM layoffs_raw
