WITH
{{_clean}},
{{_exact_tags}},
{{_tag_rules}},
{{_panel}},
{{_analysable}},
{{_market}}
SELECT quarter_label,
  CAST(row_number() OVER (ORDER BY quarter_label DESC) AS BIGINT) AS position,
  quarter_label = (SELECT q FROM cur_q) AS is_current,
  quarter_label = (SELECT q FROM prior_q) AS is_prior,
  quarter_label <= (SELECT q FROM cur_q)
    AND count(*) FILTER (WHERE quarter_label <= (SELECT q FROM cur_q))
        OVER (ORDER BY quarter_label DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) <= 4 AS in_trailing
FROM labels
