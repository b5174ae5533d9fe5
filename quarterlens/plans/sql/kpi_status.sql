WITH
{{_clean}},
{{_exact_tags}},
{{_tag_rules}},
{{_panel}},
{{_coverage}},
counts AS (
  UNPIVOT (SELECT company_name, total_filings, COLUMNS('.*_missing_count') FROM coverage)
  ON COLUMNS('.*_missing_count') INTO NAME col VALUE missing_count
)
SELECT company_name, replace(col, '_missing_count', '') AS kpi, missing_count,
  round_even(missing_count * 100.0 / total_filings, 2) AS missing_pct,
  CASE
    WHEN missing_count = total_filings THEN 'always missing'
    WHEN missing_count > 0 THEN 'partially missing'
    ELSE 'complete'
  END AS status
FROM counts
