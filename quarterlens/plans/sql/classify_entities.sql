WITH
{{_clean}},
{{_exact_tags}},
{{_tag_rules}},
{{_panel}},
{{_analysable}},
{{_latest}}
SELECT company_name, report_period,
  CASE
    WHEN regexp_matches(upper(company_name), 'ETF|TRUST|FUND|POOL|GRANTOR') THEN 'fund'
    WHEN coalesce(contains(upper(form_type), '20-F'), false) THEN 'ifrs'
    WHEN regexp_matches(upper(company_name), 'ACQUISITION|SPAC|SHELL|BLANK CHECK') THEN 'shell'
    WHEN regexp_matches(upper(company_name), 'BANK|INSURANCE|FINANCIAL|INVESTMENT|MUTUAL|CAPITAL|LENDING|CREDIT|SAVINGS')
      THEN 'financial'
    WHEN inventory IS NULL THEN 'service'
    ELSE 'standard'
  END AS entity_class
FROM latest_unfilled
