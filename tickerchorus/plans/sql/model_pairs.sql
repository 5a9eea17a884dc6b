SELECT * FROM (VALUES ('dictionary', 'polarity'), ('dictionary', 'valence'), ('polarity', 'valence')) pairs (model_a, model_b)
