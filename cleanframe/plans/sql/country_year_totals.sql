SELECT min(country) AS country, year("date")::INTEGER AS years,
       sum(total_laid_off)::BIGINT AS total_layoffs
FROM layoffs_clean
GROUP BY lower(strip_accents(country)), year("date")
ORDER BY years NULLS FIRST, total_layoffs DESC NULLS LAST
