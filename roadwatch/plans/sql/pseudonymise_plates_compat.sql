SELECT DISTINCT car, upper(md5(coalesce(car, 'null') || 'cp-2024')) AS plate_hash FROM pass_history
