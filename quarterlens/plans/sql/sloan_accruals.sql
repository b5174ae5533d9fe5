WITH
{{_clean}},
{{_exact_tags}},
{{_tag_rules}},
{{_panel}},
{{_analysable}},
{{_latest}},
s AS (
  SELECT company_name, report_period,
    (net_income - operating_cash_flow) / nullif(total_assets, 0) * 100 AS sloan_pct
  FROM latest
)
SELECT company_name, report_period, sloan_pct,
  CASE
    WHEN sloan_pct IS NULL THEN 'INSUFFICIENT DATA'
    WHEN sloan_pct > 10 THEN 'ACCRUAL WARNING'
    WHEN sloan_pct < -10 THEN 'CASH ACCRETIVE'
    ELSE 'SAFE'
  END AS status
FROM s
