SELECT * EXCLUDE (i) FROM {heuristic}
