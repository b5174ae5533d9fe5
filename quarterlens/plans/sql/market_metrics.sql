WITH
{{_clean}},
{{_exact_tags}},
{{_tag_rules}},
{{_panel}},
{{_analysable}},
{{_market}}
SELECT * FROM metrics
