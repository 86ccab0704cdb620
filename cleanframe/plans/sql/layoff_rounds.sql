WITH events AS (
    SELECT *, lower(strip_accents(company)) AS g,
           "date" - lag("date") OVER (PARTITION BY lower(strip_accents(company)) ORDER BY "date") AS gap
    FROM layoffs_clean
    WHERE company IS NOT NULL AND "date" IS NOT NULL
),
numbered AS (
    SELECT *, 1 + count(*) FILTER (WHERE gap > 30) OVER (PARTITION BY g ORDER BY "date") AS round,
           min(company) OVER (PARTITION BY g) AS spelling
    FROM events
)
SELECT min(spelling) AS company, round::INTEGER AS round, min("date") AS first_date, max("date") AS last_date,
       count(*) AS events, sum(total_laid_off)::BIGINT AS total_layoffs,
       (min("date") - lag(max("date")) OVER (PARTITION BY g ORDER BY round))::INTEGER AS days_since_previous
FROM numbered
GROUP BY g, round
