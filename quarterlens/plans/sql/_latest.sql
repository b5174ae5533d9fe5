-- Each analysable company's latest row (by report period) with the previous row's items.
latest AS (
  SELECT * FROM (
    SELECT *,
      row_number() OVER w AS rn,
      lead(filing_id) OVER w AS prev_filing_id,
      lead(report_period) OVER w AS prev_report_period,
      lead(revenue) OVER w AS prev_revenue,
      lead(operating_income) OVER w AS prev_operating_income,
      lead(gross_profit) OVER w AS prev_gross_profit
    FROM analysable
    WINDOW w AS (PARTITION BY company_name ORDER BY report_period DESC)
  ) WHERE rn = 1
),
latest_unfilled AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY company_name ORDER BY report_period DESC) AS rn FROM unfilled
  ) WHERE rn = 1
)
