SELECT *
FROM (SELECT *, row_number() OVER (
                 PARTITION BY lower(strip_accents(company)), lower(strip_accents(location)),
                              lower(strip_accents(industry)), total_laid_off,
                              lower(strip_accents(percentage_laid_off)), lower(strip_accents("date")),
                              lower(strip_accents(stage)), lower(strip_accents(country)),
                              funds_raised_millions
                 ORDER BY company, location, industry, total_laid_off, percentage_laid_off,
                          "date", stage, country, funds_raised_millions)::INTEGER AS row_num
      FROM layoffs_raw)
WHERE row_num > 1
