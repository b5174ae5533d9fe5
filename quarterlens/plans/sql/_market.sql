-- Market metrics per analysable row and the default current and prior calendar quarters.
metrics AS (
  SELECT company_name, report_period,
    CAST(year(report_period) AS VARCHAR) || 'Q' || CAST(quarter(report_period) AS VARCHAR) AS quarter_label,
    revenue, gross_profit, ebitda, net_income, total_assets, total_liabilities, equity,
    gross_profit / nullif(revenue, 0) * 100 AS gross_margin_pct,
    ebitda / nullif(revenue, 0) * 100 AS ebitda_margin_pct,
    net_income / nullif(revenue, 0) * 100 AS net_margin_pct,
    net_income / nullif(total_assets, 0) * 100 AS roa_pct,
    total_liabilities / nullif(equity, 0) AS debt_to_equity,
    operating_cash_flow - capex AS fcf,
    operating_cash_flow AS ocf
  FROM analysable
),
labels AS (SELECT DISTINCT quarter_label FROM metrics WHERE quarter_label IS NOT NULL),
cur_q AS (SELECT max(quarter_label) AS q FROM labels),
prior_q AS (
  SELECT coalesce(
    (SELECT max(quarter_label) FROM labels WHERE quarter_label < (SELECT q FROM cur_q)),
    (SELECT quarter_label FROM labels ORDER BY quarter_label DESC LIMIT 1 OFFSET 1),
    (SELECT q FROM cur_q)) AS q
)
