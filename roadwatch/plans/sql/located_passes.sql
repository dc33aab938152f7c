SELECT h.*, d.lon, d.lat FROM pass_history h LEFT JOIN ({checkpoint_dimension}) d ON h.card = d.card
