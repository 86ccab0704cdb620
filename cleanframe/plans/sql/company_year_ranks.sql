SELECT *, dense_rank() OVER (PARTITION BY years ORDER BY total_layoffs DESC NULLS LAST)::INTEGER AS ranking
FROM (SELECT min(company) AS company, year("date")::INTEGER AS years,
             sum(total_laid_off)::BIGINT AS total_layoffs
      FROM layoffs_clean
      WHERE "date" IS NOT NULL
      GROUP BY lower(strip_accents(company)), year("date"))
ORDER BY ranking
