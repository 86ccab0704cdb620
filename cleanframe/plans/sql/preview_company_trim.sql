SELECT company, trim(company, ' ') AS proposed
FROM (SELECT DISTINCT company FROM layoffs_raw)
WHERE starts_with(company, ' ') OR ends_with(company, ' ')
