SELECT * EXCLUDE (label) FROM {{labelled_features}}
