WITH
{{_clean}},
{{_exact_tags}},
{{_tag_rules}},
{{_panel}},
{{_coverage}}
SELECT * EXCLUDE (always_missing, partially_missing),
  CAST(len(always_missing) AS BIGINT) AS fully_missing_kpis_count, always_missing, partially_missing
FROM coverage
