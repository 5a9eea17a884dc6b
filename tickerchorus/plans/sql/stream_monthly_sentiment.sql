-- uses: monthly_sentiment
SELECT * EXCLUDE (model) FROM monthly_sentiment WHERE model = 'dictionary'
