WITH
{{_clean}},
{{_exact_tags}},
{{_tag_rules}},
{{_panel}},
{{_analysable}},
{{_market}},
metric_long AS (
  UNPIVOT (SELECT company_name, quarter_label, revenue, gross_margin_pct, ebitda_margin_pct, net_margin_pct, roa_pct,
                  ocf, fcf, debt_to_equity FROM metrics)
  ON revenue, gross_margin_pct, ebitda_margin_pct, net_margin_pct, roa_pct, ocf, fcf, debt_to_equity
  INTO NAME metric VALUE value
),
pairs AS (
  SELECT metric, company_name,
    avg(CASE WHEN quarter_label = (SELECT q FROM cur_q) THEN value END) AS cur,
    avg(CASE WHEN quarter_label = (SELECT q FROM prior_q) THEN value END) AS pri
  FROM metric_long
  GROUP BY metric, company_name
),
deltas AS (
  SELECT metric, company_name,
    CASE WHEN metric = 'revenue' THEN least(greatest((cur - pri) / abs(pri) * 100, -999), 999) ELSE cur - pri END AS delta
  FROM pairs
  WHERE cur IS NOT NULL AND pri IS NOT NULL AND (metric <> 'revenue' OR abs(pri) > 1000)
)
SELECT metric, CAST(row_number() OVER (PARTITION BY metric ORDER BY delta DESC, company_name) AS BIGINT) AS rank,
       company_name, delta
FROM deltas
QUALIFY rank <= 10
