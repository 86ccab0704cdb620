WITH per_line AS (
    SELECT upload_id, line_no, count(*) AS copies,
           min(received_at) AS first_at, max(received_at) AS last_at
    FROM layoff_uploads
    GROUP BY upload_id, line_no
),
per_file AS (
    SELECT upload_id, count(*) AS received_lines, sum(copies - 1) AS repeated_lines,
           min(first_at) AS first_received_at, max(last_at) AS last_received_at
    FROM per_line
    GROUP BY upload_id
)
SELECT m.upload_id, m.file_name, m.sent_at, m.declared_rows,
       coalesce(p.received_lines, 0)::BIGINT AS received_lines,
       coalesce(p.repeated_lines, 0)::BIGINT AS repeated_lines,
       p.first_received_at, p.last_received_at,
       CASE WHEN coalesce(p.received_lines, 0) = 0 THEN 'missing'
            WHEN p.received_lines < m.declared_rows THEN 'truncated'
            WHEN p.received_lines > m.declared_rows THEN 'extra'
            ELSE 'complete' END AS status
FROM upload_manifest m
LEFT JOIN per_file p USING (upload_id)
