SELECT count(DISTINCT lower(strip_accents(company))) AS collated_companies,
       count(DISTINCT company) AS binary_companies
FROM layoffs_clean
