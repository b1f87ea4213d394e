SELECT clock_date AS date, keyword, count(*) AS total
FROM landed JOIN keywords ON contains(lower(tweet), keyword)
WHERE curated AND clock_date <> DATE '2022-12-28' GROUP BY 1, 2
