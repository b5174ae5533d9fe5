WITH {{_clean}},
{{_reported}}
SELECT a.company_id, a.financial_tag, a.report_date, a.quarters, a.unit, a.filings,
  a.filing_id AS first_filing_id, a.value AS first_value, b.filing_id AS last_filing_id, b.value AS last_value,
  CASE WHEN a.value <> 0 THEN 100 * ((b.value - a.value) / abs(a.value)) END AS change_pct
FROM ranked a JOIN ranked b
  ON a.company_id = b.company_id AND a.financial_tag = b.financial_tag AND a.report_date = b.report_date
  AND a.quarters IS NOT DISTINCT FROM b.quarters AND a.unit = b.unit
WHERE a.nth = 1 AND b.nth = b.filings AND a.value <> b.value
