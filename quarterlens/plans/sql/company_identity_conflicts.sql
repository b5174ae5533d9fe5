WITH
{{_clean}},
{{_exact_tags}},
{{_tag_rules}},
{{_panel}},
known_names AS (SELECT DISTINCT company_id, company_name, report_period FROM filing_rows WHERE company_name IS NOT NULL)
SELECT n.company_id, n.company_name,
  (SELECT count(DISTINCT a.company_name) FROM known_names a WHERE a.company_id = n.company_id) AS names,
  (SELECT count(DISTINCT a.company_id) FROM known_names a WHERE a.company_name = n.company_name) AS companies,
  min(n.report_period) AS first_period,
  max(n.report_period) AS last_period,
  count(n.report_period) AS periods,
  count(*) FILTER (WHERE p.company_id <> n.company_id) AS periods_lost
FROM known_names n
LEFT JOIN panel p ON p.company_name = n.company_name AND p.report_period = n.report_period
GROUP BY n.company_id, n.company_name
HAVING names > 1 OR companies > 1
