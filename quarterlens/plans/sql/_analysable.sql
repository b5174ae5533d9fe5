-- Companies with fewer than 15 KPIs missing in every row; working-capital items zero-filled.
sparse AS (
  SELECT company_name,
    (count(revenue) = 0)::INT + (count(cost_of_revenue) = 0)::INT + (count(gross_profit) = 0)::INT
    + (count(operating_income) = 0)::INT + (count(depreciation_amortization) = 0)::INT
    + (count(income_before_tax) = 0)::INT + (count(net_income) = 0)::INT + (count(total_assets) = 0)::INT
    + (count(total_liabilities) = 0)::INT + (count(equity) = 0)::INT + (count(receivables) = 0)::INT
    + (count(payables) = 0)::INT + (count(inventory) = 0)::INT + (count(operating_cash_flow) = 0)::INT
    + (count(investing_cash_flow) = 0)::INT + (count(financing_cash_flow) = 0)::INT + (count(capex) = 0)::INT
    + (count(ebitda) = 0)::INT AS empty_kpis
  FROM panel
  WHERE company_name IS NOT NULL
  GROUP BY company_name
),
unfilled AS (
  SELECT p.* FROM panel p JOIN sparse s ON s.company_name = p.company_name WHERE s.empty_kpis < 15
),
analysable AS (
  SELECT * REPLACE (
    coalesce(receivables, 0) AS receivables, coalesce(inventory, 0) AS inventory,
    coalesce(payables, 0) AS payables, coalesce(capex, 0) AS capex)
  FROM unfilled
)
