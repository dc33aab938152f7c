WITH listed AS (
  SELECT car FROM (
    SELECT car, action, row_number() OVER (PARTITION BY car ORDER BY edited_at DESC, edit_id DESC) AS rn
    FROM watchlist_edits
  ) WHERE rn = 1 AND action = 'add'
), h AS (
  SELECT * FROM pass_history WHERE car IN (SELECT car FROM listed)
), agg AS (
  SELECT car, count(*) AS sightings, count(DISTINCT card) AS checkpoints,
         min("time") AS first_time, max("time") AS last_time
  FROM h GROUP BY car
)
SELECT l.car, coalesce(a.sightings, 0) AS sightings, coalesce(a.checkpoints, 0) AS checkpoints,
       a.first_time,
       (SELECT max(card) FROM h WHERE h.car = l.car AND h."time" = a.first_time) AS first_card,
       a.last_time,
       (SELECT max(card) FROM h WHERE h.car = l.car AND h."time" = a.last_time) AS last_card
FROM listed l LEFT JOIN agg a ON a.car = l.car
