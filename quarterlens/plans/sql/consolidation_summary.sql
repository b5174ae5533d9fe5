WITH
{{_clean}},
{{_exact_tags}},
{{_tag_rules}},
{{_panel}}
SELECT (SELECT count(*) FROM filing_rows) AS rows_before,
       (SELECT count(*) FROM panel) AS rows_kept,
       (SELECT count(*) FROM filing_rows) - (SELECT count(*) FROM panel) AS rows_removed,
       (SELECT count(DISTINCT company_name) FROM panel) AS companies
