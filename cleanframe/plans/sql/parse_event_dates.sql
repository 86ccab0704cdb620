SELECT * REPLACE (strptime("date", '%m/%d/%Y')::DATE AS "date") FROM layoffs_raw
