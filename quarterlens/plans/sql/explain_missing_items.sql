WITH
{{_clean}},
{{_exact_tags}},
{{_tag_rules}},
{{_panel}},
{{_analysable}},
{{_latest}},
items AS (
  SELECT company_name,
    CASE
      WHEN regexp_matches(upper(company_name), 'ETF|TRUST|FUND|POOL|GRANTOR') THEN 'fund'
      WHEN coalesce(contains(upper(form_type), '20-F'), false) THEN 'ifrs'
      WHEN regexp_matches(upper(company_name), 'ACQUISITION|SPAC|SHELL|BLANK CHECK') THEN 'shell'
      WHEN regexp_matches(upper(company_name), 'BANK|INSURANCE|FINANCIAL|INVESTMENT|MUTUAL|CAPITAL|LENDING|CREDIT|SAVINGS')
        THEN 'financial'
      WHEN inventory IS NULL THEN 'service'
      ELSE 'standard'
    END AS entity_class,
    list_filter([
      CASE WHEN revenue IS NULL THEN 'revenue' END,
      CASE WHEN cost_of_revenue IS NULL THEN 'cost_of_revenue' END,
      CASE WHEN receivables IS NULL THEN 'receivables' END,
      CASE WHEN payables IS NULL THEN 'payables' END,
      CASE WHEN inventory IS NULL THEN 'inventory' END,
      CASE WHEN capex IS NULL THEN 'capex' END], lambda x: x IS NOT NULL) AS missing_items
  FROM latest_unfilled
)
SELECT company_name, entity_class, missing_items,
  CASE
    WHEN len(missing_items) = 0 THEN 'complete'
    WHEN entity_class IN ('fund', 'ifrs', 'shell', 'financial') THEN entity_class
    WHEN missing_items = ['inventory'] THEN 'service'
    ELSE 'non-standard disclosure'
  END AS reason
FROM items
