WITH e AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, epoch ORDER BY logged_at DESC) AS rn FROM training_log
  ) WHERE rn = 1
), r AS (
  SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY epoch) AS k,
    val_loss IS NOT NULL AND NOT isnan(val_loss) AS ok FROM e
), b AS (
  SELECT *, min(CASE WHEN ok THEN val_loss END) OVER (PARTITION BY run_id ORDER BY epoch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_best
  FROM r
), i AS (SELECT *, ok AND val_loss < coalesce(prev_best, 'infinity'::DOUBLE) AS improved FROM b),
c AS (
  SELECT *, k - coalesce(max(CASE WHEN improved THEN k END) OVER (PARTITION BY run_id ORDER BY epoch
                                                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS since
  FROM i
), s AS (SELECT run_id, min(CASE WHEN since >= 15 THEN k END) AS stop_k, max(k) AS last_k FROM c GROUP BY 1),
kept AS (SELECT c.*, s.stop_k FROM c JOIN s USING (run_id) WHERE k <= coalesce(s.stop_k, s.last_k))
SELECT run_id, any_value(model) AS model, arg_max(CASE WHEN improved THEN epoch END, CASE WHEN improved THEN k END) AS best_epoch,
  arg_max(CASE WHEN improved THEN val_loss END, CASE WHEN improved THEN k END) AS best_val_loss,
  arg_max(epoch, k) AS epochs_used, bool_or(stop_k IS NOT NULL) AS stopped_early
FROM kept GROUP BY 1
