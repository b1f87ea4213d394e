SELECT id, user_name, post ->> '$.source' AS source,
       post ->> '$.metadata.result_type' AS result_type,
       TRY_CAST(post ->> '$.possibly_sensitive' AS BOOLEAN) AS possibly_sensitive,
       TRY_CAST(post ->> '$.geo.coordinates[0]' AS DOUBLE) AS latitude,
       TRY_CAST(post ->> '$.geo.coordinates[1]' AS DOUBLE) AS longitude,
       CASE WHEN json_type(post, '$.edit_history_ids') = 'ARRAY'
            THEN json_array_length(post, '$.edit_history_ids')::INTEGER END AS versions
FROM records WHERE readable AND local_date = DATE '2023-02-07'
