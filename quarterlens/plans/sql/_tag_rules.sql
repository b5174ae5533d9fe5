-- Parent facts at the filing's own report period, and the four-tier element-to-KPI map.
pcf AS (
  SELECT f.source_quarter, f.filing_id, f.financial_tag, f.taxonomy_version, f.report_date, f.quarters, f.unit,
         f.reported_value, s.company_id, trim(s.company_name) AS company_name, s.fiscal_year, s.fiscal_period,
         s.form_type, s.report_period
  FROM facts f
  JOIN filings s
    ON f.source_quarter = s.source_quarter AND f.filing_id = s.filing_id AND f.report_date = s.report_period
  WHERE (f.segment IS NULL OR trim(f.segment) = '') AND (f.co_registrant IS NULL OR trim(f.co_registrant) = '')
),
pres_match AS (
  SELECT source_quarter, financial_tag, min(rule) AS rule
  FROM (
    SELECT source_quarter, financial_tag,
      CASE
        WHEN statement_type IN ('IS', 'CF') AND regexp_matches(presentation_label, '(?is)depreciat|amortiz') THEN 0
        WHEN statement_type = 'CF'
          AND regexp_matches(presentation_label, '(?is)property.*plant.*equipment|capital expenditure') THEN 1
        WHEN statement_type = 'IS'
          AND regexp_matches(presentation_label, '(?is)cost of sales|cost of revenue|cost of goods') THEN 2
        WHEN statement_type = 'IS' AND regexp_matches(presentation_label, '(?is)gross profit|gross margin') THEN 3
        WHEN statement_type = 'IS'
          AND regexp_matches(presentation_label, '(?is)operating income|operating loss|operating profit') THEN 4
      END AS rule
    FROM presentation
  )
  WHERE rule IS NOT NULL
  GROUP BY source_quarter, financial_tag
),
pres_kpi AS (
  SELECT source_quarter, financial_tag,
    ['depreciation_amortization', 'capex', 'cost_of_revenue', 'gross_profit', 'operating_income'][rule + 1] AS kpi
  FROM pres_match
),
tax_match AS (
  SELECT source_quarter, financial_tag, min(rule) AS rule
  FROM (
    SELECT source_quarter, financial_tag,
      CASE
        WHEN regexp_matches(label, '(?is)depreciation.*amortization|depreciation expense|amortization expense') THEN 0
        WHEN regexp_matches(label, '(?is)revenue from contract with customer|sales revenue net|total revenues') THEN 1
      END AS rule
    FROM taxonomy
  )
  WHERE rule IS NOT NULL
  GROUP BY source_quarter, financial_tag
),
tax_kpi AS (
  SELECT source_quarter, financial_tag, ['depreciation_amortization', 'revenue'][rule + 1] AS kpi FROM tax_match
),
candidates AS (
  SELECT DISTINCT source_quarter, financial_tag,
    regexp_matches(lower(financial_tag),
      'increasedecrease|proceeds|payments|receipts|cashprovided|adjustments|reconciliation|effectof|cashequivalents|inflow|outflow|operatingactivities|investingactivities|financingactivities|amortization|depreciation')
      AS guarded,
    lower(financial_tag) AS t
  FROM pcf
),
named AS (
  SELECT source_quarter, financial_tag,
    CASE
      WHEN NOT guarded AND regexp_matches(t, 'revenue|sales|turnover') THEN 'revenue'
      WHEN NOT guarded AND regexp_matches(t, 'costofgoods|costofsales|costofrevenue|costofservices') THEN 'cost_of_revenue'
      WHEN NOT guarded AND t IN ('grossprofit', 'grossmargin') THEN 'gross_profit'
      WHEN NOT guarded AND t IN ('operatingincomeloss', 'operatingincome', 'operatingprofitloss',
                                 'profitlossfromoperatingactivities') THEN 'operating_income'
      WHEN regexp_matches(t, 'depreciationandamortization|depreciationexpense|amortizationexpense|amortisationexpense')
        THEN 'depreciation_amortization'
      WHEN NOT guarded AND regexp_matches(t, 'beforetax|beforeincometax|beforeincometaxes') THEN 'income_before_tax'
      WHEN NOT guarded AND t IN ('netincomeloss', 'profitloss', 'netincome', 'comprehensiveincome') THEN 'net_income'
      WHEN NOT guarded AND t IN ('assets', 'assetstotal') THEN 'total_assets'
      WHEN NOT guarded AND t IN ('liabilities', 'liabilitiestotal') THEN 'total_liabilities'
      WHEN NOT guarded AND t IN ('stockholdersequity', 'equity', 'equityattributabletoowners') THEN 'equity'
      WHEN NOT guarded AND regexp_matches(t, 'accountsreceivable|tradereceivables|currentreceivables') THEN 'receivables'
      WHEN NOT guarded AND regexp_matches(t, 'accountspayable|tradepayables|currentpayables') THEN 'payables'
      WHEN NOT guarded AND regexp_matches(t, 'inventorynet|inventories|inventoryrawmaterials') THEN 'inventory'
      WHEN regexp_matches(t, 'cashprovidedbyusedinoperatingactivities|cashflowsfromusedinoperatingactivities|cashflowfromusedinoperatingactivities')
        THEN 'operating_cash_flow'
      WHEN regexp_matches(t, 'cashprovidedbyusedininvestingactivities|cashflowsfromusedininvestingactivities')
        THEN 'investing_cash_flow'
      WHEN regexp_matches(t, 'cashprovidedbyusedinfinancingactivities|cashflowsfromusedinfinancingactivities')
        THEN 'financing_cash_flow'
      WHEN regexp_matches(t, 'paymentstoacquirepropertyplantandequipment|purchaseofpropertyplantandequipment|paymentsforpurchaseofpropertyplantandequipment')
        THEN 'capex'
    END AS kpi
  FROM candidates
),
tag_map AS (
  SELECT c.source_quarter, c.financial_tag,
    coalesce(e.kpi, p.kpi, x.kpi, n.kpi) AS kpi,
    CASE
      WHEN e.kpi IS NOT NULL THEN e.tag_priority
      WHEN p.kpi IS NOT NULL THEN 90
      WHEN x.kpi IS NOT NULL THEN 95
      WHEN n.kpi IS NOT NULL THEN 99
    END AS tag_priority,
    CASE
      WHEN e.kpi IS NOT NULL THEN 'exact'
      WHEN p.kpi IS NOT NULL THEN 'presentation'
      WHEN x.kpi IS NOT NULL THEN 'taxonomy'
      WHEN n.kpi IS NOT NULL THEN 'pattern'
    END AS tier
  FROM candidates c
  LEFT JOIN exact_tags e ON e.financial_tag = c.financial_tag
  LEFT JOIN pres_kpi p ON p.source_quarter = c.source_quarter AND p.financial_tag = c.financial_tag
  LEFT JOIN tax_kpi x ON x.source_quarter = c.source_quarter AND x.financial_tag = c.financial_tag
  LEFT JOIN named n ON n.source_quarter = c.source_quarter AND n.financial_tag = c.financial_tag
  WHERE coalesce(e.kpi, p.kpi, x.kpi, n.kpi) IS NOT NULL
)
