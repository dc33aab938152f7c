WITH e AS (
  SELECT *, lag(action) OVER (PARTITION BY car ORDER BY edited_at, edit_id) AS prev FROM watchlist_edits
), s AS (
  SELECT * FROM e WHERE action = 'add' AND (prev IS NULL OR prev <> 'add')
)
SELECT s.edit_id AS from_edit_id, s.car, s.edited_at AS listed_from,
       (SELECT min(r.edited_at) FROM watchlist_edits r
         WHERE r.car = s.car AND r.action = 'remove'
           AND (r.edited_at > s.edited_at OR (r.edited_at = s.edited_at AND r.edit_id > s.edit_id))) AS listed_until
FROM s
