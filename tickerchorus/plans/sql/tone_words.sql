SELECT upper(word) AS word,
       coalesce(bool_or(positive > 0), false) AS is_positive,
       coalesce(bool_or(negative > 0), false) AS is_negative
FROM tone_dictionary
WHERE word IS NOT NULL
GROUP BY upper(word)
HAVING is_positive OR is_negative
