-- Per named company: rows and missing counts of each KPI.
coverage_counts AS (
  SELECT company_name, CAST(count(*) AS BIGINT) AS total_filings,
    CAST(count(*) FILTER (WHERE revenue IS NULL) AS BIGINT) AS revenue_missing_count,
    CAST(count(*) FILTER (WHERE cost_of_revenue IS NULL) AS BIGINT) AS cost_of_revenue_missing_count,
    CAST(count(*) FILTER (WHERE gross_profit IS NULL) AS BIGINT) AS gross_profit_missing_count,
    CAST(count(*) FILTER (WHERE operating_income IS NULL) AS BIGINT) AS operating_income_missing_count,
    CAST(count(*) FILTER (WHERE depreciation_amortization IS NULL) AS BIGINT) AS depreciation_amortization_missing_count,
    CAST(count(*) FILTER (WHERE income_before_tax IS NULL) AS BIGINT) AS income_before_tax_missing_count,
    CAST(count(*) FILTER (WHERE net_income IS NULL) AS BIGINT) AS net_income_missing_count,
    CAST(count(*) FILTER (WHERE total_assets IS NULL) AS BIGINT) AS total_assets_missing_count,
    CAST(count(*) FILTER (WHERE total_liabilities IS NULL) AS BIGINT) AS total_liabilities_missing_count,
    CAST(count(*) FILTER (WHERE equity IS NULL) AS BIGINT) AS equity_missing_count,
    CAST(count(*) FILTER (WHERE receivables IS NULL) AS BIGINT) AS receivables_missing_count,
    CAST(count(*) FILTER (WHERE payables IS NULL) AS BIGINT) AS payables_missing_count,
    CAST(count(*) FILTER (WHERE inventory IS NULL) AS BIGINT) AS inventory_missing_count,
    CAST(count(*) FILTER (WHERE operating_cash_flow IS NULL) AS BIGINT) AS operating_cash_flow_missing_count,
    CAST(count(*) FILTER (WHERE investing_cash_flow IS NULL) AS BIGINT) AS investing_cash_flow_missing_count,
    CAST(count(*) FILTER (WHERE financing_cash_flow IS NULL) AS BIGINT) AS financing_cash_flow_missing_count,
    CAST(count(*) FILTER (WHERE capex IS NULL) AS BIGINT) AS capex_missing_count,
    CAST(count(*) FILTER (WHERE ebitda IS NULL) AS BIGINT) AS ebitda_missing_count
  FROM panel
  WHERE company_name IS NOT NULL
  GROUP BY company_name
),
coverage AS (
  SELECT company_name, total_filings,
  revenue_missing_count, round_even(revenue_missing_count * 100.0 / total_filings, 2) AS revenue_missing_pct,
  cost_of_revenue_missing_count, round_even(cost_of_revenue_missing_count * 100.0 / total_filings, 2) AS cost_of_revenue_missing_pct,
  gross_profit_missing_count, round_even(gross_profit_missing_count * 100.0 / total_filings, 2) AS gross_profit_missing_pct,
  operating_income_missing_count, round_even(operating_income_missing_count * 100.0 / total_filings, 2) AS operating_income_missing_pct,
  depreciation_amortization_missing_count, round_even(depreciation_amortization_missing_count * 100.0 / total_filings, 2) AS depreciation_amortization_missing_pct,
  income_before_tax_missing_count, round_even(income_before_tax_missing_count * 100.0 / total_filings, 2) AS income_before_tax_missing_pct,
  net_income_missing_count, round_even(net_income_missing_count * 100.0 / total_filings, 2) AS net_income_missing_pct,
  total_assets_missing_count, round_even(total_assets_missing_count * 100.0 / total_filings, 2) AS total_assets_missing_pct,
  total_liabilities_missing_count, round_even(total_liabilities_missing_count * 100.0 / total_filings, 2) AS total_liabilities_missing_pct,
  equity_missing_count, round_even(equity_missing_count * 100.0 / total_filings, 2) AS equity_missing_pct,
  receivables_missing_count, round_even(receivables_missing_count * 100.0 / total_filings, 2) AS receivables_missing_pct,
  payables_missing_count, round_even(payables_missing_count * 100.0 / total_filings, 2) AS payables_missing_pct,
  inventory_missing_count, round_even(inventory_missing_count * 100.0 / total_filings, 2) AS inventory_missing_pct,
  operating_cash_flow_missing_count, round_even(operating_cash_flow_missing_count * 100.0 / total_filings, 2) AS operating_cash_flow_missing_pct,
  investing_cash_flow_missing_count, round_even(investing_cash_flow_missing_count * 100.0 / total_filings, 2) AS investing_cash_flow_missing_pct,
  financing_cash_flow_missing_count, round_even(financing_cash_flow_missing_count * 100.0 / total_filings, 2) AS financing_cash_flow_missing_pct,
  capex_missing_count, round_even(capex_missing_count * 100.0 / total_filings, 2) AS capex_missing_pct,
  ebitda_missing_count, round_even(ebitda_missing_count * 100.0 / total_filings, 2) AS ebitda_missing_pct,
  list_filter([CASE WHEN revenue_missing_count = total_filings THEN 'revenue' END, CASE WHEN cost_of_revenue_missing_count = total_filings THEN 'cost_of_revenue' END, CASE WHEN gross_profit_missing_count = total_filings THEN 'gross_profit' END, CASE WHEN operating_income_missing_count = total_filings THEN 'operating_income' END, CASE WHEN depreciation_amortization_missing_count = total_filings THEN 'depreciation_amortization' END, CASE WHEN income_before_tax_missing_count = total_filings THEN 'income_before_tax' END, CASE WHEN net_income_missing_count = total_filings THEN 'net_income' END, CASE WHEN total_assets_missing_count = total_filings THEN 'total_assets' END, CASE WHEN total_liabilities_missing_count = total_filings THEN 'total_liabilities' END, CASE WHEN equity_missing_count = total_filings THEN 'equity' END, CASE WHEN receivables_missing_count = total_filings THEN 'receivables' END, CASE WHEN payables_missing_count = total_filings THEN 'payables' END, CASE WHEN inventory_missing_count = total_filings THEN 'inventory' END, CASE WHEN operating_cash_flow_missing_count = total_filings THEN 'operating_cash_flow' END, CASE WHEN investing_cash_flow_missing_count = total_filings THEN 'investing_cash_flow' END, CASE WHEN financing_cash_flow_missing_count = total_filings THEN 'financing_cash_flow' END, CASE WHEN capex_missing_count = total_filings THEN 'capex' END, CASE WHEN ebitda_missing_count = total_filings THEN 'ebitda' END], lambda x: x IS NOT NULL) AS always_missing,
  list_filter([CASE WHEN revenue_missing_count > 0 AND revenue_missing_count < total_filings THEN 'revenue' END, CASE WHEN cost_of_revenue_missing_count > 0 AND cost_of_revenue_missing_count < total_filings THEN 'cost_of_revenue' END, CASE WHEN gross_profit_missing_count > 0 AND gross_profit_missing_count < total_filings THEN 'gross_profit' END, CASE WHEN operating_income_missing_count > 0 AND operating_income_missing_count < total_filings THEN 'operating_income' END, CASE WHEN depreciation_amortization_missing_count > 0 AND depreciation_amortization_missing_count < total_filings THEN 'depreciation_amortization' END, CASE WHEN income_before_tax_missing_count > 0 AND income_before_tax_missing_count < total_filings THEN 'income_before_tax' END, CASE WHEN net_income_missing_count > 0 AND net_income_missing_count < total_filings THEN 'net_income' END, CASE WHEN total_assets_missing_count > 0 AND total_assets_missing_count < total_filings THEN 'total_assets' END, CASE WHEN total_liabilities_missing_count > 0 AND total_liabilities_missing_count < total_filings THEN 'total_liabilities' END, CASE WHEN equity_missing_count > 0 AND equity_missing_count < total_filings THEN 'equity' END, CASE WHEN receivables_missing_count > 0 AND receivables_missing_count < total_filings THEN 'receivables' END, CASE WHEN payables_missing_count > 0 AND payables_missing_count < total_filings THEN 'payables' END, CASE WHEN inventory_missing_count > 0 AND inventory_missing_count < total_filings THEN 'inventory' END, CASE WHEN operating_cash_flow_missing_count > 0 AND operating_cash_flow_missing_count < total_filings THEN 'operating_cash_flow' END, CASE WHEN investing_cash_flow_missing_count > 0 AND investing_cash_flow_missing_count < total_filings THEN 'investing_cash_flow' END, CASE WHEN financing_cash_flow_missing_count > 0 AND financing_cash_flow_missing_count < total_filings THEN 'financing_cash_flow' END, CASE WHEN capex_missing_count > 0 AND capex_missing_count < total_filings THEN 'capex' END, CASE WHEN ebitda_missing_count > 0 AND ebitda_missing_count < total_filings THEN 'ebitda' END], lambda x: x IS NOT NULL) AS partially_missing
  FROM coverage_counts
)
