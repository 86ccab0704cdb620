SELECT month, total_layoffs,
       sum(total_layoffs) OVER (ORDER BY month NULLS FIRST)::BIGINT AS rolling_sum
FROM (SELECT strftime("date", '%Y-%m') AS month, sum(total_laid_off)::BIGINT AS total_layoffs
      FROM layoffs_clean
      GROUP BY 1)
ORDER BY month NULLS FIRST
