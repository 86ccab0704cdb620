WITH spellings AS (
    SELECT company, count(*) AS spelling_rows,
           lower(strip_accents(trim(company, ' '))) AS group_key
    FROM layoffs_raw
    WHERE company IS NOT NULL
    GROUP BY company
),
groups AS (
    SELECT group_key, min(trim(company, ' ')) AS canonical, sum(spelling_rows)::BIGINT AS group_rows
    FROM spellings
    GROUP BY group_key
)
SELECT s.company, g.canonical, s.spelling_rows::BIGINT AS spelling_rows, g.group_rows
FROM spellings s JOIN groups g USING (group_key)
ORDER BY canonical, company
