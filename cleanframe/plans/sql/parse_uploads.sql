-- Distinct upload lines with every field parsed and the first invalid field named.
WITH lines AS (
    SELECT DISTINCT ON (upload_id, line_no) *
    FROM layoff_uploads
),
fields AS (
    SELECT upload_id, line_no,
           nullif(company, 'NULL') AS company, nullif(location, 'NULL') AS location,
           nullif(industry, 'NULL') AS industry, nullif(stage, 'NULL') AS stage,
           nullif(country, 'NULL') AS country,
           nullif(total_laid_off, 'NULL') AS total_text,
           nullif(percentage_laid_off, 'NULL') AS pct_text,
           nullif("date", 'NULL') AS date_text,
           nullif(funds_raised_millions, 'NULL') AS funds_text
    FROM lines
),
typed AS (
    SELECT *,
           CASE WHEN total_text <> '' AND regexp_full_match(total_text, '-?[0-9]+')
                THEN try_cast(total_text AS INTEGER) END AS total_value,
           CASE WHEN funds_text <> '' AND regexp_full_match(funds_text, '-?[0-9]+')
                THEN try_cast(funds_text AS INTEGER) END AS funds_value,
           nullif(date_text, '') AS date_value
    FROM fields
),
checked AS (
    SELECT *,
           total_text IS NULL OR total_text = '' OR total_value IS NOT NULL AS total_ok,
           funds_text IS NULL OR funds_text = '' OR funds_value IS NOT NULL AS funds_ok,
           pct_text IS NULL OR pct_text = ''
               OR coalesce(regexp_full_match(pct_text, '([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                           AND try_cast(pct_text AS DECIMAL(28, 18)) <= 1, false) AS pct_ok,
           date_value IS NULL
               OR (regexp_full_match(date_value, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                   AND try_strptime(date_value, '%m/%d/%Y') IS NOT NULL) AS date_ok
    FROM typed
)
SELECT upload_id, line_no,
       CASE WHEN length(company) >= 2 AND starts_with(company, '"') AND ends_with(company, '"')
            THEN replace(substr(company, 2, length(company) - 2), '""', '"') ELSE company END AS company,
       CASE WHEN length(location) >= 2 AND starts_with(location, '"') AND ends_with(location, '"')
            THEN replace(substr(location, 2, length(location) - 2), '""', '"') ELSE location END AS location,
       CASE WHEN length(industry) >= 2 AND starts_with(industry, '"') AND ends_with(industry, '"')
            THEN replace(substr(industry, 2, length(industry) - 2), '""', '"') ELSE industry END AS industry,
       total_value AS total_laid_off,
       pct_text AS percentage_laid_off,
       date_value AS "date",
       CASE WHEN length(stage) >= 2 AND starts_with(stage, '"') AND ends_with(stage, '"')
            THEN replace(substr(stage, 2, length(stage) - 2), '""', '"') ELSE stage END AS stage,
       CASE WHEN length(country) >= 2 AND starts_with(country, '"') AND ends_with(country, '"')
            THEN replace(substr(country, 2, length(country) - 2), '""', '"') ELSE country END AS country,
       funds_value AS funds_raised_millions,
       CASE WHEN NOT total_ok THEN 'total_laid_off'
            WHEN NOT pct_ok THEN 'percentage_laid_off'
            WHEN NOT date_ok THEN 'date'
            WHEN NOT funds_ok THEN 'funds_raised_millions' END AS reason
FROM checked
