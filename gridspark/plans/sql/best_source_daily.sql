SELECT series_id, date, best_source, best_score, ranking FROM {best}
