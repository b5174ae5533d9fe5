WITH
{{_clean}},
{{_exact_tags}},
{{_tag_rules}},
{{_panel}},
{{_analysable}},
series_wide AS (
  SELECT company_name, report_period, revenue, gross_profit, net_income, operating_cash_flow,
    -capex AS capex_outflow, operating_cash_flow - capex AS free_cash_flow, total_liabilities, equity
  FROM analysable
)
SELECT company_name, report_period, series, value
FROM series_wide UNPIVOT INCLUDE NULLS (
  value FOR series IN (revenue, gross_profit, net_income, operating_cash_flow, capex_outflow, free_cash_flow,
                       total_liabilities, equity)
)
