SELECT min(location) AS location, sum(total_laid_off)::BIGINT AS total_layoffs
FROM layoffs_clean
GROUP BY lower(strip_accents(location))
ORDER BY total_layoffs DESC NULLS LAST
