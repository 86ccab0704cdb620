SELECT min(country) AS country, sum(total_laid_off)::BIGINT AS total_layoffs
FROM layoffs_clean
GROUP BY lower(strip_accents(country))
ORDER BY total_layoffs DESC NULLS LAST
