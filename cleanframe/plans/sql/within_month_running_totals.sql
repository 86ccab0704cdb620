SELECT DISTINCT months, total_layoffs
FROM (SELECT strftime("date", '%Y-%m') AS months,
             sum(total_laid_off) OVER (PARTITION BY strftime("date", '%Y-%m')
                                       ORDER BY total_laid_off)::BIGINT AS total_layoffs
      FROM layoffs_clean
      WHERE total_laid_off IS NOT NULL)
