SELECT load_id, line_no, loaded_at, line, n,
       CASE WHEN n >= 3 AND regexp_full_match(f1, '[+-]?[0-9]+') THEN TRY_CAST(f1 AS BIGINT) END AS card,
       CASE WHEN n >= 3 AND regexp_full_match(f2, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(f2 AS DOUBLE) END AS lon,
       CASE WHEN n >= 3 AND regexp_full_match(f3, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(f3 AS DOUBLE) END AS lat
FROM (
  SELECT *, len(f) AS n,
         trim(f[1], ' ' || chr(9)) AS f1, trim(f[2], ' ' || chr(9)) AS f2, trim(f[3], ' ' || chr(9)) AS f3
  FROM (SELECT *, string_split(line, ',') AS f FROM checkpoint_feed)
)
