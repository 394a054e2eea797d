-- The valid stored events, each record once, with the list of their words.
SELECT DISTINCT *,
       [lower(word) FOR word IN regexp_extract_all(
           concat_ws(' ', page, item_id, message), '[\p{L}\p{Nd}]+')] AS words
FROM accepted_records
