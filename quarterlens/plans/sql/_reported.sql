-- Whole-entity facts per filing that gives one value for them, with the filing's earliest acceptance.
accepted_filings AS (
  SELECT trim(adsh) AS filing_id,
    try_strptime(left(trim(accepted), 19), '%Y-%m-%d %H:%M:%S') AS accepted_at,
    cik AS company_id
  FROM sub
  WHERE accepted_at IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY trim(adsh) ORDER BY accepted_at, cik) = 1
),
given AS (
  SELECT company_id, financial_tag, report_date, quarters, unit, filing_id, accepted_at, min(reported_value) AS value
  FROM facts JOIN accepted_filings USING (filing_id)
  WHERE coalesce(segment, '') = '' AND coalesce(co_registrant, '') = ''
    AND report_date IS NOT NULL AND reported_value IS NOT NULL
  GROUP BY ALL
  HAVING count(DISTINCT reported_value) = 1
),
ranked AS (
  SELECT *,
    row_number() OVER (fact ORDER BY accepted_at, filing_id) AS nth,
    count(*) OVER (fact) AS filings
  FROM given
  WINDOW fact AS (PARTITION BY company_id, financial_tag, report_date, quarters, unit)
)
