WITH
{{_clean}}
SELECT source_quarter, CAST(count(*) AS BIGINT) AS row_count,
  CAST(count(*) - count(DISTINCT filing_id) AS BIGINT) AS duplicate_ids,
  count(*) - count(DISTINCT filing_id) = 0 AS passed
FROM filings
GROUP BY source_quarter
