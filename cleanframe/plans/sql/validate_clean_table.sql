WITH donors AS (
    SELECT lower(strip_accents(company)) AS company_key
    FROM layoffs_clean
    WHERE company IS NOT NULL AND industry IS NOT NULL
    GROUP BY 1
),
checks AS (
    SELECT 'company_outer_spaces' AS "check",
           count(*) FILTER (WHERE starts_with(company, ' ') OR ends_with(company, ' ')) AS violations
    FROM layoffs_clean
    UNION ALL
    SELECT 'crypto_variants',
           count(*) FILTER (WHERE starts_with(lower(strip_accents(industry)), 'crypto') AND industry <> 'Crypto')
    FROM layoffs_clean
    UNION ALL
    SELECT 'us_trailing_period',
           count(*) FILTER (WHERE starts_with(lower(strip_accents(country)), 'united states')
                              AND ends_with(country, '.'))
    FROM layoffs_clean
    UNION ALL
    SELECT 'no_measures', count(*) FILTER (WHERE total_laid_off IS NULL AND percentage_laid_off IS NULL)
    FROM layoffs_clean
    UNION ALL
    SELECT 'blank_industry', count(*) FILTER (WHERE industry = '') FROM layoffs_clean
    UNION ALL
    SELECT 'missed_backfill', count(*)
    FROM layoffs_clean c JOIN donors d ON lower(strip_accents(c.company)) = d.company_key
    WHERE c.industry IS NULL
)
SELECT "check", violations::BIGINT AS violations, violations = 0 AS passed FROM checks
