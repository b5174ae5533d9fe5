WITH
{{_clean}},
{{_exact_tags}},
{{_tag_rules}},
{{_panel}}
SELECT * FROM panel
