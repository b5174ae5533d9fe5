-- Clean release tables: text trimmed of any white space, dates and numbers parsed strictly.
filings AS (
  SELECT
    regexp_replace(adsh, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\pZ]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\pZ]+$', '', 'g') AS filing_id,
    cik AS company_id,
    regexp_replace(name, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\pZ]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\pZ]+$', '', 'g') AS company_name,
    fy AS fiscal_year,
    regexp_replace(fp, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\pZ]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\pZ]+$', '', 'g') AS fiscal_period,
    regexp_replace(form, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\pZ]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\pZ]+$', '', 'g') AS form_type,
    CASE WHEN regexp_full_match(trim(period), '[0-9]{8}') THEN try_strptime(trim(period), '%Y%m%d')::DATE END
      AS report_period,
    trim(source_quarter) AS source_quarter
  FROM sub
),
facts AS (
  SELECT
    trim(adsh) AS filing_id,
    regexp_replace(tag, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\pZ]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\pZ]+$', '', 'g') AS financial_tag,
    trim(version) AS taxonomy_version,
    CASE WHEN regexp_full_match(trim(ddate), '[0-9]{8}') THEN try_strptime(trim(ddate), '%Y%m%d')::DATE END
      AS report_date,
    qtrs AS quarters,
    trim(uom) AS unit,
    trim(segments) AS segment,
    trim(coreg) AS co_registrant,
    CASE
      WHEN regexp_full_match(trim(value), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
        AND isfinite(TRY_CAST(trim(value) AS DOUBLE))
      THEN TRY_CAST(trim(value) AS DOUBLE)
    END AS reported_value,
    trim(source_quarter) AS source_quarter
  FROM num
),
presentation AS (
  SELECT
    trim(tag) AS financial_tag,
    trim(stmt) AS statement_type,
    regexp_replace(plabel, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\pZ]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\pZ]+$', '', 'g')
      AS presentation_label,
    trim(source_quarter) AS source_quarter
  FROM pre
),
taxonomy AS (
  SELECT
    trim(tag) AS financial_tag,
    regexp_replace(tlabel, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\pZ]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\pZ]+$', '', 'g') AS label,
    trim(source_quarter) AS source_quarter
  FROM tag
)
