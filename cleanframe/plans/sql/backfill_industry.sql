WITH blanked AS (SELECT * REPLACE (nullif(industry, '') AS industry) FROM layoffs_raw),
donors AS (
    SELECT lower(strip_accents(company)) AS company_key, min(industry) AS donor
    FROM blanked
    WHERE company IS NOT NULL AND industry IS NOT NULL
    GROUP BY 1
)
SELECT b.* REPLACE (coalesce(b.industry, d.donor) AS industry)
FROM blanked b
LEFT JOIN donors d ON lower(strip_accents(b.company)) = d.company_key
