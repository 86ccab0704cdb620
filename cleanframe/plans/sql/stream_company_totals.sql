SELECT min(trim(company, ' ')) AS company, sum(total_laid_off)::BIGINT AS total_layoffs,
       count(*) AS lines
FROM uploads_imported
GROUP BY lower(strip_accents(trim(company, ' ')))
