WITH
{{_clean}},
{{_exact_tags}},
{{_tag_rules}},
{{_panel}},
{{_analysable}},
{{_latest}},
side AS (
  SELECT company_name, report_period,
    'FY' || CAST(fiscal_year AS VARCHAR) || ' ' || fiscal_period AS fiscal_label,
    revenue,
    gross_profit / nullif(revenue, 0) * 100 AS gross_margin,
    ebitda / nullif(revenue, 0) * 100 AS ebitda_margin,
    net_income / nullif(revenue, 0) * 100 AS net_margin,
    total_assets, total_liabilities, equity,
    total_liabilities / nullif(equity, 0) AS debt_to_equity,
    coalesce(operating_cash_flow - capex, 0) / nullif(coalesce(ebitda, 0), 0) * 100 AS fcf_conversion
  FROM latest
)
SELECT r.request_id, r.company_a, r.company_b,
  a.report_period AS report_period_a, b.report_period AS report_period_b,
  a.fiscal_label AS fiscal_label_a, b.fiscal_label AS fiscal_label_b,
  a.revenue AS revenue_a, b.revenue AS revenue_b,
  a.gross_margin AS gross_margin_a, b.gross_margin AS gross_margin_b,
  a.ebitda_margin AS ebitda_margin_a, b.ebitda_margin AS ebitda_margin_b,
  a.net_margin AS net_margin_a, b.net_margin AS net_margin_b,
  a.total_assets AS total_assets_a, b.total_assets AS total_assets_b,
  a.total_liabilities AS total_liabilities_a, b.total_liabilities AS total_liabilities_b,
  a.equity AS equity_a, b.equity AS equity_b,
  a.debt_to_equity AS debt_to_equity_a, b.debt_to_equity AS debt_to_equity_b,
  a.fcf_conversion AS fcf_conversion_a, b.fcf_conversion AS fcf_conversion_b
FROM peer_requests r
LEFT JOIN side a ON a.company_name = r.company_a
LEFT JOIN side b ON b.company_name = r.company_b
