WITH
{{_clean}},
{{_exact_tags}},
{{_tag_rules}}
SELECT source_quarter, filing_id, financial_tag, taxonomy_version, report_date, quarters, unit, reported_value,
       company_id, company_name, fiscal_year, fiscal_period, form_type, report_period
FROM pcf
