-- uses: signal_panels
SELECT * EXCLUDE (model) FROM signal_panels WHERE model = 'dictionary'
