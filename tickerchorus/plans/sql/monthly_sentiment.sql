-- uses: monthly_sums
SELECT * EXCLUDE (score_sum), round(score_sum, 8)::DOUBLE AS sentiment_sum, sentiment_sum / mentions AS sentiment
FROM monthly_sums
