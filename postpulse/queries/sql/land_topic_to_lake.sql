SELECT clock_date AS local_date, id_str,
       'investasi-' || clock_date || '/tweet-' || id_str || '.json' AS record_key,
       arrival, post AS payload
FROM landed
