WITH
{{_clean}},
{{_exact_tags}},
{{_reported}},
flows AS (
  SELECT company_id, financial_tag, unit, report_date, quarters, value
  FROM ranked
  WHERE nth = filings AND quarters BETWEEN 1 AND 4 AND NOT contains(lower(unit), 'shares')
    AND financial_tag IN (SELECT financial_tag FROM exact_tags)
),
choices AS (
  SELECT company_id, financial_tag, unit, report_date, quarters AS n, value AS amount FROM flows WHERE quarters = 1
  UNION ALL
  SELECT a.company_id, a.financial_tag, a.unit, a.report_date, a.quarters, a.value - arg_max(b.value, b.report_date)
  FROM flows a JOIN flows b
    ON a.company_id = b.company_id AND a.financial_tag = b.financial_tag AND a.unit = b.unit
    AND b.quarters = a.quarters - 1 AND a.report_date - b.report_date BETWEEN 80 AND 100
  GROUP BY a.company_id, a.financial_tag, a.unit, a.report_date, a.quarters, a.value
),
single AS (
  SELECT * FROM choices
  QUALIFY row_number() OVER (PARTITION BY company_id, financial_tag, unit, report_date ORDER BY n) = 1
),
linked AS (
  SELECT a.company_id, a.financial_tag, a.unit, a.report_date, a.amount, max(b.report_date) AS before
  FROM single a LEFT JOIN single b
    ON a.company_id = b.company_id AND a.financial_tag = b.financial_tag AND a.unit = b.unit
    AND a.report_date - b.report_date BETWEEN 80 AND 100
  GROUP BY a.company_id, a.financial_tag, a.unit, a.report_date, a.amount
),
amounts AS (
  SELECT company_id, financial_tag, unit, report_date, value AS amount, 'annual' AS basis FROM flows WHERE quarters = 4
  UNION ALL
  SELECT a.company_id, a.financial_tag, a.unit, a.report_date, a.amount + b.amount + c.amount + d.amount, 'quarters'
  FROM linked a
  JOIN linked b ON b.company_id = a.company_id AND b.financial_tag = a.financial_tag AND b.unit = a.unit AND b.report_date = a.before
  JOIN linked c ON c.company_id = a.company_id AND c.financial_tag = a.financial_tag AND c.unit = a.unit AND c.report_date = b.before
  JOIN linked d ON d.company_id = a.company_id AND d.financial_tag = a.financial_tag AND d.unit = a.unit AND d.report_date = c.before
)
SELECT a.company_id, a.unit, a.report_date, t.kpi, a.amount, a.financial_tag, a.basis
FROM amounts a JOIN exact_tags t ON t.financial_tag = a.financial_tag
WHERE t.kpi NOT IN ('total_assets', 'total_liabilities', 'equity', 'receivables', 'payables', 'inventory')
QUALIFY row_number() OVER (PARTITION BY a.company_id, a.unit, a.report_date, t.kpi ORDER BY t.tag_priority, a.basis) = 1
