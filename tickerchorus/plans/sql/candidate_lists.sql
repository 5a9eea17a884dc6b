-- uses: clean_comments
SELECT *,
       list_filter(regexp_extract_all(body, '[\p{L}\p{N}_]+'), lambda w: regexp_full_match(w, '[A-Z]{1,5}')) AS candidates
FROM clean_comments
