SELECT min(company) AS company, sum(total_laid_off)::BIGINT AS total_layoffs
FROM layoffs_clean
GROUP BY lower(strip_accents(company))
ORDER BY total_layoffs DESC NULLS LAST
