-- Every issue type of the ledger, ranked by its number of entries.
SELECT
    issue_type,
    (row_number() OVER (ORDER BY count(*) DESC, issue_type))::INT AS issue_rank,
    count(*) AS issues,
    count(DISTINCT worker_no) AS workers
FROM issue_ledger
GROUP BY issue_type
