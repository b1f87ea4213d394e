SELECT count(*) AS total_tweet FROM facts
