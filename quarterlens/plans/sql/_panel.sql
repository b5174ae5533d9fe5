-- Best fact per filing and KPI, one derived row per filing, then one row per company and period.
scored AS (
  SELECT p.*, m.kpi, m.tag_priority,
    CASE
      WHEN m.kpi IN ('total_assets', 'total_liabilities', 'equity', 'receivables', 'payables', 'inventory') THEN 0
      WHEN p.quarters = 4 AND p.form_type IS NOT DISTINCT FROM '10-K' THEN 0
      WHEN p.quarters = 1 AND p.form_type IS DISTINCT FROM '10-K' THEN 0
      ELSE 1
    END AS duration_score
  FROM pcf p
  JOIN tag_map m ON m.source_quarter = p.source_quarter AND m.financial_tag = p.financial_tag
  WHERE CASE
          WHEN m.kpi IN ('total_assets', 'total_liabilities', 'equity', 'receivables', 'payables', 'inventory')
            THEN p.quarters = 0
          ELSE p.quarters > 0
        END
),
best AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY source_quarter, filing_id, kpi
      ORDER BY duration_score, tag_priority, quarters, financial_tag, unit, reported_value NULLS LAST
    ) AS rn
    FROM scored
  ) WHERE rn = 1
),
wide AS (
  SELECT source_quarter, filing_id,
    max(CASE WHEN kpi = 'revenue' THEN reported_value END) AS revenue,
    max(CASE WHEN kpi = 'cost_of_revenue' THEN reported_value END) AS cost_of_revenue,
    max(CASE WHEN kpi = 'gross_profit' THEN reported_value END) AS gross_profit,
    max(CASE WHEN kpi = 'operating_income' THEN reported_value END) AS operating_income,
    max(CASE WHEN kpi = 'depreciation_amortization' THEN reported_value END) AS depreciation_amortization,
    max(CASE WHEN kpi = 'income_before_tax' THEN reported_value END) AS income_before_tax,
    max(CASE WHEN kpi = 'net_income' THEN reported_value END) AS net_income,
    max(CASE WHEN kpi = 'total_assets' THEN reported_value END) AS total_assets,
    max(CASE WHEN kpi = 'total_liabilities' THEN reported_value END) AS total_liabilities,
    max(CASE WHEN kpi = 'equity' THEN reported_value END) AS equity,
    max(CASE WHEN kpi = 'receivables' THEN reported_value END) AS receivables,
    max(CASE WHEN kpi = 'payables' THEN reported_value END) AS payables,
    max(CASE WHEN kpi = 'inventory' THEN reported_value END) AS inventory,
    max(CASE WHEN kpi = 'operating_cash_flow' THEN reported_value END) AS operating_cash_flow,
    max(CASE WHEN kpi = 'investing_cash_flow' THEN reported_value END) AS investing_cash_flow,
    max(CASE WHEN kpi = 'financing_cash_flow' THEN reported_value END) AS financing_cash_flow,
    max(CASE WHEN kpi = 'capex' THEN reported_value END) AS capex
  FROM best
  GROUP BY source_quarter, filing_id
),
filing_cols AS (
  SELECT DISTINCT source_quarter, filing_id, company_id, trim(company_name) AS company_name, fiscal_year,
         fiscal_period, form_type, report_period
  FROM filings
),
joined AS (
  SELECT c.filing_id, c.company_id, c.company_name, c.fiscal_year, c.fiscal_period, c.form_type, c.report_period,
         c.source_quarter, w.* EXCLUDE (source_quarter, filing_id)
  FROM filing_cols c JOIN wide w ON w.source_quarter = c.source_quarter AND w.filing_id = c.filing_id
),
d1 AS (SELECT * REPLACE (coalesce(gross_profit, revenue - coalesce(cost_of_revenue, 0)) AS gross_profit) FROM joined),
d2 AS (SELECT * REPLACE (coalesce(cost_of_revenue, revenue - gross_profit) AS cost_of_revenue) FROM d1),
d3 AS (SELECT * REPLACE (coalesce(revenue, gross_profit + cost_of_revenue) AS revenue) FROM d2),
d4 AS (SELECT * REPLACE (coalesce(equity, total_assets - total_liabilities) AS equity) FROM d3),
d5 AS (SELECT * REPLACE (coalesce(total_liabilities, total_assets - equity) AS total_liabilities) FROM d4),
d6 AS (SELECT * REPLACE (coalesce(total_assets, total_liabilities + equity) AS total_assets) FROM d5),
filing_rows AS (
  SELECT * REPLACE (coalesce(income_before_tax, operating_income, net_income) AS income_before_tax),
    coalesce(operating_income + coalesce(depreciation_amortization, 0), net_income) AS ebitda
  FROM d6
),
ranked_rows AS (
  SELECT *,
    (revenue IS NOT NULL)::INT + (cost_of_revenue IS NOT NULL)::INT + (gross_profit IS NOT NULL)::INT
    + (operating_income IS NOT NULL)::INT + (depreciation_amortization IS NOT NULL)::INT
    + (income_before_tax IS NOT NULL)::INT + (net_income IS NOT NULL)::INT + (total_assets IS NOT NULL)::INT
    + (total_liabilities IS NOT NULL)::INT + (equity IS NOT NULL)::INT + (receivables IS NOT NULL)::INT
    + (payables IS NOT NULL)::INT + (inventory IS NOT NULL)::INT + (operating_cash_flow IS NOT NULL)::INT
    + (investing_cash_flow IS NOT NULL)::INT + (financing_cash_flow IS NOT NULL)::INT + (capex IS NOT NULL)::INT
    + (ebitda IS NOT NULL)::INT AS kpi_count,
    CASE
      WHEN contains(upper(form_type), '10-K') OR contains(upper(form_type), '20-F') THEN 0
      WHEN contains(upper(form_type), '10-Q') THEN 1
      WHEN contains(upper(form_type), '6-K') THEN 2
      WHEN contains(upper(form_type), '8-K') THEN 4
      ELSE 3
    END AS form_rank
  FROM filing_rows
),
panel AS (
  SELECT * EXCLUDE (kpi_count, form_rank, rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY company_name, report_period
      ORDER BY kpi_count DESC, form_rank, filing_id DESC, source_quarter DESC
    ) AS rn
    FROM ranked_rows
  ) WHERE rn = 1
)
