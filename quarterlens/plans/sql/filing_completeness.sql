WITH
{{_clean}},
{{_exact_tags}},
{{_tag_rules}},
{{_panel}}
SELECT source_quarter, filing_id, company_name, CAST(kpi_count AS BIGINT) AS kpi_count,
       CAST(form_rank AS BIGINT) AS form_rank
FROM ranked_rows
