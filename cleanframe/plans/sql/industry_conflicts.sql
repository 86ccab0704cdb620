SELECT min(company) AS company,
       count(DISTINCT lower(strip_accents(industry))) FILTER (WHERE industry <> '') AS industries,
       min(industry) FILTER (WHERE industry <> '') AS first_industry,
       max(industry) FILTER (WHERE industry <> '') AS last_industry
FROM layoffs_raw
WHERE company IS NOT NULL
GROUP BY lower(strip_accents(company))
HAVING count(DISTINCT lower(strip_accents(industry))) FILTER (WHERE industry <> '') >= 2
ORDER BY company
