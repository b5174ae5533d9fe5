WITH
{{_clean}},
ids AS (SELECT DISTINCT source_quarter, filing_id FROM filings),
children AS (
  SELECT source_quarter, filing_id, 'num' AS table_name FROM facts
  UNION ALL
  SELECT trim(source_quarter), trim(adsh), 'pre' FROM pre
)
SELECT c.source_quarter, c.table_name, CAST(count(*) AS BIGINT) AS child_rows,
  CAST(count(*) FILTER (WHERE i.filing_id IS NULL) AS BIGINT) AS orphan_rows,
  count(*) FILTER (WHERE i.filing_id IS NULL) = 0 AS passed
FROM children c
LEFT JOIN ids i ON i.source_quarter = c.source_quarter AND i.filing_id = c.filing_id
GROUP BY c.source_quarter, c.table_name
