-- uses: ticker_mentions valence_scores
SELECT * FROM ticker_mentions JOIN (SELECT DISTINCT comment_id, compound FROM valence_scores) USING (comment_id)
