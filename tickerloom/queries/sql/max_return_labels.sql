SELECT * EXCLUDE (kind) FROM scaled_labels WHERE kind = 'max'
