WITH
{{_clean}},
{{_exact_tags}},
{{_tag_rules}},
{{_panel}},
{{_analysable}},
{{_market}},
codes AS (
  SELECT trim(source_quarter) AS source_quarter, trim(adsh) AS filing_id, floor(min(sic) / 100)::BIGINT AS industry
  FROM sub
  GROUP BY ALL
),
coded AS (
  SELECT m.*, c.industry
  FROM metrics m
    JOIN analysable a ON a.company_name = m.company_name AND a.report_period = m.report_period
    JOIN codes c ON c.source_quarter = a.source_quarter AND c.filing_id = a.filing_id
  WHERE c.industry IS NOT NULL
),
company_values AS (
  SELECT company_name, quarter_label, industry, metric, avg(value) AS value
  FROM (
    UNPIVOT (
      SELECT company_name, quarter_label, industry, revenue, gross_margin_pct, ebitda_margin_pct, net_margin_pct,
        roa_pct, ocf, fcf, debt_to_equity
      FROM coded
    ) ON revenue, gross_margin_pct, ebitda_margin_pct, net_margin_pct, roa_pct, ocf, fcf, debt_to_equity
    INTO NAME metric VALUE value
  )
  GROUP BY ALL
)
SELECT v.*,
  count(*) OVER peers AS companies,
  median(value) OVER peers AS industry_median,
  CASE WHEN companies > 1 THEN
    100 * ((SELECT count(*) FROM company_values o
      WHERE o.quarter_label = v.quarter_label AND o.industry = v.industry AND o.metric = v.metric AND o.value < v.value)
      / (companies - 1)::DOUBLE) END AS percentile
FROM company_values v
WINDOW peers AS (PARTITION BY quarter_label, industry, metric)
