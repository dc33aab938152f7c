WITH lines AS ({checkpoint_lines}),
valid AS (SELECT * FROM lines WHERE card IS NOT NULL AND lon IS NOT NULL AND lat IS NOT NULL
          AND loaded_at <= TIMESTAMPTZ '2024-03-10 00:00:00+00')
SELECT card, lon, lat, load_id, line_no, loaded_at FROM (
  SELECT *, row_number() OVER (PARTITION BY card ORDER BY load_id DESC, line_no DESC) AS rn FROM valid
) WHERE rn = 1
