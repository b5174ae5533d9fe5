WITH
{{_clean}},
{{_exact_tags}},
{{_tag_rules}},
{{_panel}}
SELECT source_quarter, filing_id, kpi, financial_tag, quarters, unit, reported_value,
       CAST(duration_score AS BIGINT) AS duration_score, CAST(tag_priority AS BIGINT) AS tag_priority
FROM best
