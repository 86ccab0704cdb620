SELECT * FROM layoffs_raw WHERE starts_with(lower(strip_accents(industry)), 'crypto')
