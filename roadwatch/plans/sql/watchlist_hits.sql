WITH listed AS (
  SELECT car FROM (
    SELECT car, action, row_number() OVER (PARTITION BY car ORDER BY edited_at DESC, edit_id DESC) AS rn
    FROM watchlist_edits
  ) WHERE rn = 1 AND action = 'add'
)
SELECT * FROM pass_history WHERE car IN (SELECT car FROM listed)
