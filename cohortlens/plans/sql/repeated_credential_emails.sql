SELECT email, count(*) AS rows, count(DISTINCT (credential_status, notes)) AS distinct_rows,
 list_sort(list(DISTINCT credential_status) FILTER (WHERE credential_status IS NOT NULL)) AS statuses
FROM credential_status GROUP BY email HAVING count(*) >= 2
