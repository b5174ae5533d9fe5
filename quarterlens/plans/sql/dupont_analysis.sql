WITH
{{_clean}},
{{_exact_tags}},
{{_tag_rules}},
{{_panel}},
{{_analysable}},
{{_latest}},
bases AS (
  SELECT company_name, report_period, net_income,
    CASE WHEN revenue IS NULL OR revenue = 0 THEN 1.0 ELSE revenue END AS r,
    CASE WHEN total_assets IS NULL OR total_assets = 0 THEN 1.0 ELSE total_assets END AS a,
    CASE WHEN equity IS NULL OR equity = 0 THEN 1.0 ELSE equity END AS e
  FROM latest
)
SELECT company_name, report_period,
  coalesce(net_income / r * 100, 0) AS net_margin,
  r / a AS asset_turnover,
  a / e AS equity_multiplier,
  coalesce(net_income / e * 100, 0) AS roe
FROM bases
