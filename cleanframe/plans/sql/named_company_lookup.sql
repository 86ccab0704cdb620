SELECT * FROM layoffs_raw
WHERE lower(strip_accents(company)) = 'airbnb' OR starts_with(lower(strip_accents(company)), 'bally')
