WITH
{{_clean}},
{{_exact_tags}},
{{_tag_rules}},
{{_panel}},
{{_analysable}},
{{_market}}
SELECT company_name, quarter_label,
  avg(revenue) AS revenue, avg(gross_profit) AS gross_profit, avg(ebitda) AS ebitda, avg(net_income) AS net_income,
  avg(total_assets) AS total_assets, avg(total_liabilities) AS total_liabilities, avg(equity) AS equity,
  avg(ocf) AS ocf, avg(fcf) AS fcf, avg(gross_margin_pct) AS gross_margin_pct,
  avg(ebitda_margin_pct) AS ebitda_margin_pct, avg(net_margin_pct) AS net_margin_pct, avg(roa_pct) AS roa_pct,
  avg(debt_to_equity) AS debt_to_equity
FROM metrics
WHERE quarter_label = (SELECT q FROM cur_q)
GROUP BY company_name, quarter_label
