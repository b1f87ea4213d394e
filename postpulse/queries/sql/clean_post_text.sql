SELECT arrival, tweet,
       trim(regexp_replace(
           replace(regexp_replace(unlinked, '[^\x00-\x7f]', '', 'g'), chr(10), ' '),
           '[^\x00-\x1f\x7f0-9A-Za-z\\]+', ' ', 'g'), ' ') AS tweet_corrected
FROM fetches
