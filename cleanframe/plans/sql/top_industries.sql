SELECT min(industry) AS industry, sum(total_laid_off)::BIGINT AS total_layoffs
FROM layoffs_clean
GROUP BY lower(strip_accents(industry))
ORDER BY total_layoffs DESC NULLS LAST, industry ASC NULLS FIRST
LIMIT 5
