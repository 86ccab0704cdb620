SELECT min(stage) AS stage, sum(total_laid_off)::BIGINT AS total_layoffs
FROM layoffs_clean
GROUP BY lower(strip_accents(stage))
ORDER BY total_layoffs DESC NULLS LAST
