-- uses: portfolio_weights
SELECT * EXCLUDE (model) FROM portfolio_weights WHERE model = 'dictionary'
