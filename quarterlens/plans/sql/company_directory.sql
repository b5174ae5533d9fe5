WITH
{{_clean}},
{{_exact_tags}},
{{_tag_rules}},
{{_panel}},
{{_analysable}}
SELECT company_name, count(*) AS filings FROM analysable GROUP BY company_name
