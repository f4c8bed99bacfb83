"""Reference SQL (DuckDB dialect) for the hold-out evaluation jobs."""

# Precision-recall points per model: one per distinct score.
_CURVE = """
per_score AS (
  SELECT home_id, actuator, classifier_name, score AS threshold,
         sum(label) AS pos, sum(1 - label) AS neg
  FROM holdout_scores GROUP BY ALL),
curve AS (
  SELECT home_id, actuator, classifier_name, threshold,
         CAST(sum(pos) OVER w AS BIGINT) AS tp, CAST(sum(neg) OVER w AS BIGINT) AS fp,
         sum(pos) OVER (PARTITION BY home_id, actuator, classifier_name) AS p_all
  FROM per_score
  WINDOW w AS (PARTITION BY home_id, actuator, classifier_name ORDER BY threshold DESC
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
points AS (
  SELECT home_id, actuator, classifier_name, threshold, tp, fp,
         tp / (tp + fp) AS precision, CASE WHEN p_all = 0 THEN 0.0 ELSE tp / p_all END AS recall
  FROM curve),
best AS (
  SELECT home_id, actuator, classifier_name,
         arg_max(threshold, (obj, -threshold)) AS best_thresh, max(obj) AS best_optimizer
  FROM (SELECT *, 2 * precision * recall / (precision / 5 + recall + 0.01) AS obj FROM points)
  GROUP BY ALL),
predicted AS (
  SELECT s.home_id, s.actuator, s.classifier_name, s.state_id, s.label,
         CAST(CASE WHEN s.score >= b.best_thresh THEN 1 ELSE 0 END AS TINYINT) AS prediction
  FROM holdout_scores s JOIN best b USING (home_id, actuator, classifier_name)),
confusion AS (
  SELECT home_id, actuator, classifier_name,
         count(*) FILTER (WHERE prediction = 1 AND label = 1) AS tp,
         count(*) FILTER (WHERE prediction = 1 AND label = 0) AS fp,
         count(*) FILTER (WHERE prediction = 0 AND label = 1) AS fn,
         count(*) FILTER (WHERE prediction = 0 AND label = 0) AS tn
  FROM predicted GROUP BY ALL),
cls AS (
  SELECT *, (tp + tn) / (tp + fp + fn + tn) AS accuracy,
         CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
         CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall
  FROM confusion),
area AS (
  SELECT home_id, actuator, classifier_name, coalesce(sum(piece), 0.0) AS auc
  FROM (SELECT *, (recall - coalesce(lag(recall) OVER w, 0.0))
                  * (coalesce(lag(precision) OVER w, 1.0) + precision) / 2 AS piece
        FROM points WINDOW w AS (PARTITION BY home_id, actuator, classifier_name ORDER BY threshold DESC))
  GROUP BY ALL),
ranked AS (
  SELECT b.*, c.accuracy, c.precision, c.recall, a.auc,
         CASE b.classifier_name WHEN 'DecisionTreeClassifier' THEN 0 WHEN 'LogisticRegression' THEN 1
              WHEN 'RandomForestClassifier' THEN 2 WHEN 'SVMClassifier' THEN 3 ELSE 4 END AS rnk
  FROM best b JOIN cls c USING (home_id, actuator, classifier_name)
  JOIN area a USING (home_id, actuator, classifier_name)),
flagged AS (
  SELECT *, precision > 0.7 AND best_optimizer > coalesce(max(CASE WHEN precision > 0.7 THEN best_optimizer END)
              OVER (PARTITION BY home_id, actuator ORDER BY rnk, classifier_name
                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0.0) AS model_enabled
  FROM ranked),
champ AS (
  SELECT home_id, actuator, arg_max(classifier_name, rnk) AS champion
  FROM flagged WHERE model_enabled GROUP BY ALL),
board AS (
  SELECT f.home_id, f.actuator, f.classifier_name, f.accuracy, f.precision, f.recall, f.auc,
         f.best_thresh, f.best_optimizer, f.model_enabled, c.champion
  FROM (SELECT *, row_number() OVER (PARTITION BY home_id, actuator
                                     ORDER BY best_optimizer DESC, rnk, classifier_name) AS rn
        FROM flagged) f
  LEFT JOIN champ c USING (home_id, actuator) WHERE rn = 1),
latest AS (
  SELECT home_id, actuator, max(toggled_at) AS last_toggled_at FROM model_overrides GROUP BY ALL),
toggles AS (
  SELECT o.home_id, o.actuator, l.last_toggled_at, bool_and(o.model_enabled) AS toggle_enabled
  FROM model_overrides o JOIN latest l USING (home_id, actuator)
  WHERE o.toggled_at = l.last_toggled_at GROUP BY ALL),
toggled AS (
  SELECT b.*, t.last_toggled_at IS NOT NULL AS overridden, t.last_toggled_at,
         CASE WHEN t.last_toggled_at IS NOT NULL THEN t.toggle_enabled ELSE b.model_enabled END AS enabled
  FROM board b LEFT JOIN toggles t USING (home_id, actuator))"""

PR_CURVE_SQL = "WITH" + _CURVE + """
SELECT home_id, actuator, classifier_name, threshold, tp, fp, precision, recall FROM points"""

BEST_THRESHOLD_SQL = "WITH" + _CURVE + """
SELECT home_id, actuator, classifier_name, best_thresh, best_optimizer FROM best"""

APPLY_THRESHOLD_SQL = "WITH" + _CURVE + """
SELECT home_id, classifier_name, state_id, label, prediction FROM predicted"""

CLASSIFICATION_METRICS_SQL = "WITH" + _CURVE + """
SELECT home_id, actuator, classifier_name, tp, fp, fn, tn, accuracy, precision, recall FROM cls"""

PR_AUC_SQL = "WITH" + _CURVE + """
SELECT home_id, actuator, classifier_name, auc FROM area"""

SELECT_CHAMPION_SQL = "WITH" + _CURVE + """
SELECT f.home_id, f.actuator, f.classifier_name, f.model_enabled,
       coalesce(c.champion = f.classifier_name, false) AS is_champion
FROM flagged f LEFT JOIN champ c USING (home_id, actuator)"""

METRICS_TABLE_SQL = "WITH" + _CURVE + """
SELECT home_id, actuator, classifier_name, accuracy, precision, recall, auc, best_thresh,
       best_optimizer, model_enabled
FROM flagged"""

LEADERBOARD_SQL = "WITH" + _CURVE + """
SELECT * FROM board"""

SET_ENABLED_SQL = "WITH" + _CURVE + """
SELECT home_id, actuator, model_enabled, enabled, overridden, last_toggled_at FROM toggled"""

ENABLED_ACTUATORS_SQL = "WITH" + _CURVE + """
SELECT home_id, actuator, champion IS NOT NULL AS has_champion FROM toggled WHERE enabled"""

PUBLISH_LEADERBOARD_SQL = "WITH" + _CURVE + """
SELECT home_id, actuator, classifier_name, accuracy, precision, recall, auc, best_thresh,
       best_optimizer, model_enabled, enabled, champion
FROM toggled"""

MULTILABEL_METRICS_SQL = """
WITH r AS (
  SELECT home_id, classifier_name, actuator,
         CASE WHEN (score > 0.5) = (label = 1) THEN 1.0 ELSE 0.0 END AS hit,
         -(label * ln(least(greatest(score, 1e-7), 1 - 1e-7))
           + (1 - label) * ln(1 - least(greatest(score, 1e-7), 1 - 1e-7))) AS loss
  FROM holdout_scores)
SELECT home_id, classifier_name, actuator, count(*) AS rows, avg(hit) AS accuracy, avg(loss) AS log_loss
FROM r GROUP BY GROUPING SETS ((home_id, classifier_name, actuator), (home_id, classifier_name))"""
