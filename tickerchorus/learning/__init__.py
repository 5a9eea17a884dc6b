"""Jobs that train models on manual labels or prices and write the models and reports to a folder."""
