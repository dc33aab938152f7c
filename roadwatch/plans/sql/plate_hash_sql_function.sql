SELECT DISTINCT car, upper(md5(car || 'cp-2024')) AS plate_hash FROM pass_history WHERE car IS NOT NULL
