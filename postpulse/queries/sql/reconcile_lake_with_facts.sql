SELECT local_date, count(*) FILTER (curated) AS due,
       count(*) FILTER (curated AND copies = 0) AS missing,
       count(*) FILTER (curated AND copies = 1) AS loaded_once,
       count(*) FILTER (curated AND copies > 1) AS loaded_repeatedly,
       count(*) FILTER (NOT curated AND copies > 0) AS loaded_not_due
FROM (SELECT *, (SELECT count(*) FROM facts WHERE facts.id = records.id) AS copies FROM records)
GROUP BY 1
