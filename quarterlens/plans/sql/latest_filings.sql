WITH
{{_clean}},
{{_exact_tags}},
{{_tag_rules}},
{{_panel}},
{{_analysable}},
{{_latest}}
SELECT company_name, filing_id, report_period, prev_filing_id, prev_report_period FROM latest
