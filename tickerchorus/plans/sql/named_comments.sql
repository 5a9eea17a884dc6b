-- uses: candidate_lists symbol_universe
SELECT clean_comments.*, tickers
FROM clean_comments
JOIN (
    SELECT comment_id, list(DISTINCT ticker ORDER BY ticker) AS tickers
    FROM (SELECT comment_id, unnest(candidates) AS ticker FROM candidate_lists)
    SEMI JOIN symbol_universe USING (ticker)
    GROUP BY comment_id
) USING (comment_id)
