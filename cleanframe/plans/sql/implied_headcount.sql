-- Exact half-to-even rounding of count / fraction with integer arithmetic:
-- the fraction is scaled to an integer m by 10^18 and the count to n.
WITH scaled AS (
    SELECT company, industry, total_laid_off, percentage_laid_off,
           (try_cast(percentage_laid_off AS DECIMAL(28, 18)) * 1000000000000000000)::HUGEINT AS m,
           abs(total_laid_off)::HUGEINT * 1000000000000000000 AS n,
           sign(total_laid_off) AS sg
    FROM layoffs_clean
    WHERE total_laid_off IS NOT NULL AND percentage_laid_off IS NOT NULL
)
SELECT company, industry, total_laid_off, percentage_laid_off,
       CASE WHEN m IS NULL OR m = 0 THEN NULL
            ELSE (sg * sign(m) * (abs(n) // abs(m)
                  + CASE WHEN 2 * (abs(n) % abs(m)) > abs(m) THEN 1
                         WHEN 2 * (abs(n) % abs(m)) = abs(m) THEN (abs(n) // abs(m)) % 2
                         ELSE 0 END))::DOUBLE
       END AS employees_before_layoffs
FROM scaled
