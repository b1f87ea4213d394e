WITH held AS (
    SELECT 'lake' AS store, w.id_str AS post, w.user_name AS author, r.payload AS content, arrival,
           NULL::VARCHAR AS doc_id,
           arrival = max(arrival) OVER (PARTITION BY w.local_date, w.id_str) AS current
    FROM lake_writes w JOIN lake_records r USING (arrival)
    UNION ALL
    SELECT 'facts', id::VARCHAR, user_name, tweet, NULL, NULL, true FROM facts
    UNION ALL
    SELECT 'index', id::VARCHAR, user_name, tweet, NULL, doc_id, true FROM indexed
),
marked AS (SELECT *, coalesce(lower(author) IN ('rawebo_h0', 'zoseje_h1'), false) AS theirs FROM held)
SELECT store, post, author, content, arrival, doc_id FROM marked m
WHERE current AND NOT theirs AND NOT EXISTS (FROM marked o WHERE o.theirs AND o.post = m.post)
