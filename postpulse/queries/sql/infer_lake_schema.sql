WITH RECURSIVE fields(local_date, arrival, path, value) AS (
    SELECT local_date, arrival, NULL::VARCHAR, post::JSON FROM lake_writes WHERE readable
    UNION ALL
    SELECT local_date, arrival, concat_ws('.', fields.path, member.key), member.value
    FROM fields, json_each(fields.value) AS member WHERE json_type(fields.value) = 'OBJECT'
),
days AS (SELECT local_date, count(*) AS day_records FROM lake_writes WHERE readable GROUP BY 1)
SELECT local_date, path,
       CASE coalesce(json_type(value), 'NULL')
           WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'VARCHAR' THEN 'string'
           WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' ELSE 'number' END AS json_type,
       count(DISTINCT arrival) AS records, any_value(day_records) AS day_records
FROM fields JOIN days USING (local_date) WHERE path IS NOT NULL GROUP BY 1, 2, 3
