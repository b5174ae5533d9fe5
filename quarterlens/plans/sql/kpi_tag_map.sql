WITH
{{_clean}},
{{_exact_tags}},
{{_tag_rules}}
SELECT source_quarter, financial_tag, kpi, CAST(tag_priority AS BIGINT) AS tag_priority, tier FROM tag_map
