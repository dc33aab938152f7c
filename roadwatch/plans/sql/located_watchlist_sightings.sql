SELECT h.car, h.card, h.camera_id, h.road_id, h."time", h.speed, d.lon, d.lat
FROM ({watchlist_hits}) h LEFT JOIN ({checkpoint_dimension}) d ON h.card = d.card
