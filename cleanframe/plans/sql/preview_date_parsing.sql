SELECT "date",
       CASE WHEN regexp_full_match("date", '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
            THEN try_strptime("date", '%m/%d/%Y')::DATE END AS proposed
FROM (SELECT DISTINCT "date" FROM layoffs_raw)
