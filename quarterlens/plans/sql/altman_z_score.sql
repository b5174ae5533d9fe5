WITH
{{_clean}},
{{_exact_tags}},
{{_tag_rules}},
{{_panel}}
SELECT company_name, report_period,
  1.2 * coalesce((coalesce(receivables, 0) + coalesce(inventory, 0) - coalesce(payables, 0)) / nullif(total_assets, 0), 0)
  + 1.4 * coalesce(equity / nullif(total_assets, 0), 0)
  + 3.3 * coalesce(operating_income / nullif(total_assets, 0), 0)
  + 0.6 * coalesce(equity / nullif(total_liabilities, 0), 0)
  + 0.999 * coalesce(revenue / nullif(total_assets, 0), 0) AS z_score
FROM panel
