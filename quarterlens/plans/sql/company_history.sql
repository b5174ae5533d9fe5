WITH
{{_clean}},
{{_exact_tags}},
{{_tag_rules}},
{{_panel}},
{{_analysable}}
SELECT company_name,
  strftime(report_period, '%Y-%m-%d') AS period,
  'FY' || CAST(fiscal_year AS VARCHAR) || ' ' || fiscal_period AS fiscal_label,
  revenue,
  gross_profit / nullif(revenue, 0) * 100 AS gross_margin,
  ebitda / nullif(revenue, 0) * 100 AS ebitda_margin,
  net_income / nullif(revenue, 0) * 100 AS net_margin,
  total_assets, total_liabilities, equity,
  total_liabilities / nullif(equity, 0) AS debt_to_equity,
  operating_cash_flow,
  coalesce(operating_cash_flow - capex, 0) AS fcf,
  coalesce(operating_cash_flow - capex, 0) / nullif(coalesce(ebitda, 0), 0) * 100 AS fcf_conversion
FROM analysable
