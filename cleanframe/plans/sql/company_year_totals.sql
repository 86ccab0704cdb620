SELECT min(company) AS company, year("date")::INTEGER AS calendar_year,
       sum(total_laid_off)::BIGINT AS total_layoffs
FROM layoffs_clean
GROUP BY lower(strip_accents(company)), year("date")
ORDER BY company NULLS FIRST
