-- uses: dictionary_scores valence_scores polarity_scores
-- One row per model and distinct comment.
SELECT 'dictionary' AS model, comment_id, positive + negative AS hits, normalized_sentiment_score AS sentiment
FROM dictionary_scores
UNION SELECT 'valence', comment_id, hits, compound FROM valence_scores
UNION SELECT 'polarity', comment_id, hits, polarity_score FROM polarity_scores
