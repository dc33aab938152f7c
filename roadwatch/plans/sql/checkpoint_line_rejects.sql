WITH lines AS ({checkpoint_lines})
SELECT load_id, line_no, line,
       CASE WHEN n < 3 THEN 'too_few_fields' ELSE 'bad_number' END AS reason
FROM lines WHERE card IS NULL OR lon IS NULL OR lat IS NULL
