WITH
{{_clean}},
{{_exact_tags}},
{{_tag_rules}},
{{_panel}},
{{_analysable}},
{{_market}},
trailing_q AS (
  SELECT quarter_label FROM labels WHERE quarter_label <= (SELECT q FROM cur_q) ORDER BY quarter_label DESC LIMIT 4
),
per_q AS (
  SELECT company_name, quarter_label, avg(revenue) AS mean
  FROM metrics WHERE quarter_label IN (SELECT quarter_label FROM trailing_q)
  GROUP BY company_name, quarter_label
)
SELECT company_name, stddev_samp(mean) AS std_dev
FROM per_q
GROUP BY company_name
HAVING count(mean) = 4 AND avg(abs(mean)) > 100000
