SELECT months, monthly_layoffs,
       sum(monthly_layoffs) OVER (ORDER BY months NULLS FIRST)::BIGINT AS rolling_layoffs
FROM (SELECT strftime("date", '%Y-%m') AS months, sum(total_laid_off)::BIGINT AS monthly_layoffs
      FROM layoffs_clean
      WHERE total_laid_off IS NOT NULL
      GROUP BY 1)
ORDER BY months NULLS FIRST
