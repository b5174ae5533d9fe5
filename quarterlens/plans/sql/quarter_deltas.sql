WITH
{{_clean}},
{{_exact_tags}},
{{_tag_rules}},
{{_panel}},
{{_analysable}},
{{_market}},
means AS (
  SELECT company_name,
    avg(CASE WHEN quarter_label = (SELECT q FROM cur_q) THEN revenue END) AS current_value,
    avg(CASE WHEN quarter_label = (SELECT q FROM prior_q) THEN revenue END) AS prior_value
  FROM metrics
  GROUP BY company_name
)
SELECT company_name, current_value, prior_value,
  least(greatest((current_value - prior_value) / abs(prior_value) * 100, -999), 999) AS delta
FROM means
WHERE current_value IS NOT NULL AND prior_value IS NOT NULL AND abs(prior_value) > 1000
