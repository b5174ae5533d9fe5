WITH
{{_clean}},
{{_exact_tags}},
{{_tag_rules}},
{{_panel}},
{{_analysable}},
g AS (
  SELECT company_name, report_period,
    (net_income - lag(net_income) OVER (PARTITION BY company_name ORDER BY report_period))
      / nullif(abs(lag(net_income) OVER (PARTITION BY company_name ORDER BY report_period)), 0) * 100
      AS net_income_growth
  FROM analysable
)
SELECT company_name, report_period, net_income_growth, net_income_growth >= 0 AS favourable FROM g
