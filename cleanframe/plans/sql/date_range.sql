SELECT min("date") AS min_date, max("date") AS max_date
FROM layoffs_clean
