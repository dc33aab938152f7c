SELECT f.day, f.card, f.passes, d.lon, d.lat
FROM ({daily_checkpoint_flow}) f LEFT JOIN ({checkpoint_dimension}) d ON f.card = d.card
