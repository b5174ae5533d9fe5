WITH
raw_dates AS (
  SELECT source_quarter, 'sub' AS table_name, 'report_period' AS column_name, trim(period) AS v, 'date' AS kind FROM sub
  UNION ALL
  SELECT source_quarter, 'sub', 'filing_date', trim(filed), 'date' FROM sub
  UNION ALL
  SELECT source_quarter, 'sub', 'accepted', trim(accepted), 'timestamp' FROM sub
  UNION ALL
  SELECT source_quarter, 'num', 'report_date', trim(ddate), 'date' FROM num
),
checked AS (
  SELECT source_quarter, table_name, column_name,
    CASE
      WHEN kind = 'date' THEN regexp_full_match(v, '[0-9]{8}') AND try_strptime(v, '%Y%m%d') IS NOT NULL
      ELSE regexp_full_match(v, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?')
        AND TRY_CAST(v AS TIMESTAMP) IS NOT NULL
    END AS ok
  FROM raw_dates
)
SELECT source_quarter, table_name, column_name,
  CAST(count(*) FILTER (WHERE ok IS NOT TRUE) AS BIGINT) AS invalid_count,
  count(*) FILTER (WHERE ok IS NOT TRUE) = 0 AS passed
FROM checked
GROUP BY source_quarter, table_name, column_name
