-- The clean layoffs table computed from layoffs_raw (DuckDB SQL).
-- Text compares ignoring case and accents via lower(strip_accents(...)).
WITH numbered AS (
    SELECT *,
           row_number() OVER (
               PARTITION BY lower(strip_accents(company)), lower(strip_accents(location)),
                            lower(strip_accents(industry)), total_laid_off,
                            lower(strip_accents(percentage_laid_off)), lower(strip_accents("date")),
                            lower(strip_accents(stage)), lower(strip_accents(country)),
                            funds_raised_millions
               ORDER BY company, location, industry, total_laid_off, percentage_laid_off,
                        "date", stage, country, funds_raised_millions) AS row_num
    FROM layoffs_raw
),
standardised AS (
    SELECT trim(company, ' ') AS company,
           location,
           CASE WHEN lower(strip_accents(trim(company, ' '))) = 'airbnb' THEN 'Travel'
                WHEN starts_with(lower(strip_accents(industry)), 'crypto') THEN 'Crypto'
                ELSE nullif(industry, '') END AS industry,
           total_laid_off,
           percentage_laid_off,
           CASE WHEN regexp_full_match("date", '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                THEN try_strptime("date", '%m/%d/%Y')::DATE END AS "date",
           stage,
           CASE WHEN starts_with(lower(strip_accents(country)), 'united states')
                THEN rtrim(country, '.') ELSE country END AS country,
           funds_raised_millions
    FROM numbered
    WHERE row_num = 1
),
donors AS (
    SELECT lower(strip_accents(company)) AS company_key, min(industry) AS donor
    FROM standardised
    WHERE company IS NOT NULL AND industry IS NOT NULL
    GROUP BY 1
)
SELECT s.company, s.location, coalesce(s.industry, d.donor) AS industry, s.total_laid_off,
       s.percentage_laid_off, s."date", s.stage, s.country, s.funds_raised_millions
FROM standardised s
LEFT JOIN donors d ON lower(strip_accents(s.company)) = d.company_key
WHERE s.total_laid_off IS NOT NULL OR s.percentage_laid_off IS NOT NULL
