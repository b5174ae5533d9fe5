WITH {{_clean}},
current_facts AS (
  SELECT *, rtrim(coalesce(segment, ''), ';') AS pair
  FROM facts
  WHERE coalesce(co_registrant, '') = '' AND reported_value IS NOT NULL
    AND (source_quarter, filing_id, report_date) IN (SELECT (source_quarter, filing_id, report_period) FROM filings)
),
totals AS (
  SELECT source_quarter, filing_id, financial_tag, taxonomy_version, quarters, unit, max(reported_value) AS total
  FROM current_facts
  WHERE pair = ''
  GROUP BY ALL
),
members AS (
  SELECT source_quarter, filing_id, financial_tag, taxonomy_version, quarters, unit,
    left(pair, strpos(pair, '=') - 1) AS axis, substr(pair, strpos(pair, '=') + 1) AS member,
    max(reported_value) AS value
  FROM current_facts
  WHERE contains(pair, '=') AND NOT contains(pair, ';')
  GROUP BY ALL
)
SELECT m.*, t.total, CASE WHEN t.total <> 0 THEN 100 * (m.value / t.total) END AS share_pct
FROM members m LEFT JOIN totals t
  ON m.source_quarter = t.source_quarter AND m.filing_id = t.filing_id AND m.financial_tag = t.financial_tag
  AND m.taxonomy_version = t.taxonomy_version AND m.quarters IS NOT DISTINCT FROM t.quarters AND m.unit = t.unit
