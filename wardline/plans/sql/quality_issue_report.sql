-- uses: issue_ranking
SELECT issue_type, issues, issue_rank, coalesce(place, 0)::INT AS example_no, row_id, details
FROM issue_ranking
LEFT JOIN (
    SELECT *, row_number() OVER (PARTITION BY issue_type ORDER BY worker_no, entry_id) AS place
    FROM issue_ledger
    WHERE row_id IS NOT NULL
    QUALIFY place <= 5
) USING (issue_type)
