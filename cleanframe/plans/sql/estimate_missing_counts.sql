WITH figures AS (
    SELECT lower(strip_accents(company)) AS g, "date",
           round_even(total_laid_off / try_cast(percentage_laid_off AS DOUBLE), 0) AS figure
    FROM layoffs_clean
    WHERE total_laid_off IS NOT NULL AND try_cast(percentage_laid_off AS DOUBLE) <> 0
),
estimates AS (
    SELECT company, "date", percentage_laid_off,
           (SELECT max(f.figure ORDER BY f.figure) FROM figures f
            WHERE f.g = lower(strip_accents(c.company))
              AND f."date" = (SELECT max(l."date") FROM figures l
                              WHERE l.g = lower(strip_accents(c.company)) AND l."date" <= c."date")) AS workforce
    FROM layoffs_clean c
    WHERE total_laid_off IS NULL
)
SELECT *, workforce * try_cast(percentage_laid_off AS DOUBLE) AS estimated_laid_off
FROM estimates
