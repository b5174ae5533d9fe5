WITH {{_clean}},
{{_reported}},
flows AS (
  SELECT company_id, financial_tag, unit, report_date, quarters, value
  FROM ranked
  WHERE nth = filings AND quarters BETWEEN 1 AND 4 AND NOT contains(lower(unit), 'shares')
),
choices AS (
  SELECT company_id, financial_tag, unit, report_date, quarters AS n, value AS amount, 'reported' AS basis
  FROM flows
  WHERE quarters = 1
  UNION ALL
  SELECT a.company_id, a.financial_tag, a.unit, a.report_date, a.quarters, a.value - arg_max(b.value, b.report_date),
    'derived'
  FROM flows a JOIN flows b
    ON a.company_id = b.company_id AND a.financial_tag = b.financial_tag AND a.unit = b.unit
    AND b.quarters = a.quarters - 1 AND a.report_date - b.report_date BETWEEN 80 AND 100
  GROUP BY a.company_id, a.financial_tag, a.unit, a.report_date, a.quarters, a.value
)
SELECT company_id, financial_tag, unit, report_date, amount, basis
FROM choices
QUALIFY row_number() OVER (PARTITION BY company_id, financial_tag, unit, report_date ORDER BY n) = 1
