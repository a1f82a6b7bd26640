WITH searches (search_text, wanted, unwanted) AS (
    VALUES ('wrong passphrase', ['wrong', 'passphrase'], []),
           ('root key', ['root', 'key'], []),
           ('ungültig', ['ungültig'], []),
           ('upstream -answered', ['upstream'], ['answered'])
)
SELECT search_text, event_ts, sourcetype, host, src_ip, event
FROM (SELECT *, [lower(word) FOR word IN regexp_extract_all(event, '[\p{L}\p{Nd}]+')] AS words
      FROM event_history)
JOIN searches ON list_has_all(words, wanted) AND NOT list_has_any(words, unwanted)
