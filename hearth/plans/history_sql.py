"""Reference SQL (DuckDB dialect) for the recorder-table jobs.

Each constant states in plain SQL what one job returns, over views named
after the input tables. Tests run them on small tables and compare results
with the Spark jobs row for row.
"""

# Listed devices of each home: ids exactly as written, repeats once, with role
# and whether the id names a numeric (illuminance) sensor.
_CATALOG = """
catalog AS (
  SELECT DISTINCT home_id, entity_id, role,
         role = 'sensor' AND ends_with(entity_id, '_lux') AS is_numeric
  FROM (SELECT home_id, unnest(actuators) AS entity_id, 'actuator' AS role FROM home_options
        UNION ALL
        SELECT home_id, unnest(sensors) AS entity_id, 'sensor' AS role FROM home_options)
  WHERE entity_id IS NOT NULL),
listed AS (
  SELECT home_id, entity_id, bool_or(role = 'actuator') AS is_actuator,
         bool_or(is_numeric) AS is_numeric
  FROM catalog GROUP BY home_id, entity_id)"""

# Rows of listed devices with their flags.
_LISTED_ROWS = _CATALOG + """,
listed_rows AS (
  SELECT s.state_id, s.home_id, s.metadata_id, m.entity_id, s.state, s.last_updated_ts,
         s.old_state_id, l.is_actuator, l.is_numeric
  FROM states s JOIN states_meta m ON s.metadata_id = m.metadata_id
  JOIN listed l ON l.home_id = s.home_id AND l.entity_id = m.entity_id)"""

# The extracted history: available rows of qualifying entities, first 150 by time.
_HISTORY = _LISTED_ROWS + """,
avail AS (SELECT * FROM listed_rows WHERE state IS NOT NULL AND state <> 'unavailable'),
qualified AS (
  SELECT DISTINCT home_id, entity_id FROM avail
  WHERE last_updated_ts IS NOT NULL AND old_state_id IS NOT NULL),
ranked AS (
  SELECT a.*, row_number() OVER (PARTITION BY a.home_id, a.entity_id
                                 ORDER BY a.last_updated_ts ASC NULLS LAST, a.state_id) AS rn
  FROM avail a SEMI JOIN qualified q ON a.home_id = q.home_id AND a.entity_id = q.entity_id),
history AS (
  SELECT home_id, state_id, entity_id, state,
         make_timestamp(CAST(round(last_updated_ts * 1000000) AS BIGINT)) AS ts,
         old_state_id, is_actuator, is_numeric,
         CASE WHEN state IS NULL OR state IN ('', 'unknown', 'unavailable')
              THEN CASE WHEN is_numeric THEN '0' ELSE 'off' END ELSE state END AS state_norm
  FROM ranked WHERE rn <= 150)"""

_DECIMAL = "CASE WHEN regexp_full_match({x}, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST({x} AS DOUBLE) END"

DEVICE_CATALOG_SQL = "WITH" + _CATALOG + """
SELECT home_id, entity_id, role, is_numeric FROM catalog"""

SELECT_DEVICES_SQL = "WITH" + _LISTED_ROWS + """
SELECT state_id, home_id, entity_id, CASE WHEN is_actuator THEN 'actuator' ELSE 'sensor' END AS role,
       state, last_updated_ts, old_state_id
FROM listed_rows"""

DROP_UNAVAILABLE_SQL = """
SELECT state_id, home_id, metadata_id, state, last_updated_ts, old_state_id
FROM states WHERE state IS NOT NULL AND state <> 'unavailable'"""

RESOLVE_ENTITIES_SQL = """
SELECT s.state_id, s.home_id, s.metadata_id, m.entity_id, s.state, s.last_updated_ts, s.old_state_id
FROM states s JOIN states_meta m ON s.metadata_id = m.metadata_id"""

ACTIVE_ENTITIES_SQL = """
WITH r AS (
  SELECT s.state_id, s.home_id, m.entity_id, s.state, s.last_updated_ts, s.old_state_id
  FROM states s JOIN states_meta m ON s.metadata_id = m.metadata_id),
q AS (
  SELECT DISTINCT home_id, entity_id FROM r
  WHERE state IS NOT NULL AND state <> 'unavailable' AND last_updated_ts IS NOT NULL
    AND old_state_id IS NOT NULL)
SELECT r.* FROM r SEMI JOIN q ON r.home_id = q.home_id AND r.entity_id = q.entity_id"""

RECONCILE_DEVICES_SQL = "WITH" + _CATALOG + """,
r AS (
  SELECT s.home_id, m.entity_id, s.state, s.last_updated_ts, s.old_state_id
  FROM states s JOIN states_meta m ON s.metadata_id = m.metadata_id),
h AS (
  SELECT home_id, entity_id FROM r GROUP BY home_id, entity_id
  HAVING bool_or(state IS NOT NULL AND state <> 'unavailable')
     AND bool_or(state IS NOT NULL AND state <> 'unavailable' AND last_updated_ts IS NOT NULL
                 AND old_state_id IS NOT NULL)),
d AS (
  SELECT c.home_id, c.entity_id, c.role, h.entity_id IS NOT NULL AS has_history
  FROM catalog c LEFT JOIN h ON c.home_id = h.home_id AND c.entity_id = h.entity_id)
SELECT home_id, entity_id, role, has_history,
       bool_or(role = 'actuator' AND has_history) OVER (PARTITION BY home_id)
       AND bool_or(role = 'sensor' AND has_history) OVER (PARTITION BY home_id) AS home_ok
FROM d"""

CAP_HISTORY_SQL = """
WITH r AS (
  SELECT s.state_id, s.home_id, m.entity_id, s.state, s.last_updated_ts,
         CAST(row_number() OVER (PARTITION BY s.home_id, m.entity_id
                                 ORDER BY s.last_updated_ts ASC NULLS LAST, s.state_id) AS INTEGER) AS rank
  FROM states s JOIN states_meta m ON s.metadata_id = m.metadata_id)
SELECT * FROM r WHERE rank <= 150"""

LOAD_HISTORY_SQL = "WITH" + _HISTORY + """
SELECT home_id, state_id, entity_id, state, ts, old_state_id FROM history"""

ORDER_HISTORY_SQL = "WITH" + _HISTORY + """
SELECT row_number() OVER (ORDER BY home_id, entity_id, ts DESC NULLS LAST, state_id DESC) AS position,
       home_id, state_id, entity_id, state, ts
FROM history"""

NORMALIZE_STATES_SQL = "WITH" + _LISTED_ROWS + """
SELECT state_id, home_id, entity_id, is_numeric,
       CASE WHEN state IS NULL OR state IN ('', 'unknown', 'unavailable')
            THEN CASE WHEN is_numeric THEN '0' ELSE 'off' END ELSE state END AS state_norm
FROM listed_rows"""

BINARIZE_LABEL_SQL = "WITH" + _LISTED_ROWS + """
SELECT state_id, home_id, entity_id, CAST(CASE WHEN state = 'on' THEN 1 ELSE 0 END AS TINYINT) AS label
FROM listed_rows WHERE is_actuator"""

CALENDAR_FEATURES_SQL = """
SELECT state_id,
       CAST(((floor(last_updated_ts / 3600) % 24) + 24) % 24 AS INTEGER) AS hour,
       CAST(((floor(last_updated_ts / 86400) + 3) % 7 + 7) % 7 AS INTEGER) AS weekday
FROM states"""

COMPACT_TYPES_SQL = "WITH" + _HISTORY + """
SELECT state_id, """ + _DECIMAL.format(x="state_norm") + """ AS value,
       CAST(CASE WHEN regexp_full_match(state_norm, '[+-]?[0-9]+')
                 THEN ((TRY_CAST(state_norm AS HUGEINT) + 128) % 256 + 256) % 256 - 128 END AS TINYINT)
         AS wrapped
FROM history WHERE is_numeric"""

VALIDATE_FEATURES_SQL = "WITH" + _HISTORY + """
SELECT home_id, count(*) AS rows,
       count(*) FILTER (WHERE state_norm IS NULL) AS null_states,
       count(*) FILTER (WHERE trim(entity_id, ' ') = '') AS empty_ids,
       count(*) FILTER (WHERE is_numeric AND (""" + _DECIMAL.format(x="state_norm") + """) IS NULL) AS bad_numeric,
       count(*) FILTER (WHERE state_norm IS NULL) = 0
         AND count(*) FILTER (WHERE trim(entity_id, ' ') = '') = 0
         AND count(*) FILTER (WHERE is_numeric AND (""" + _DECIMAL.format(x="state_norm") + """) IS NULL) = 0 AS ok
FROM history GROUP BY home_id"""

PIVOT_STATES_SQL = "WITH" + _HISTORY + """,
ents AS (SELECT DISTINCT home_id, entity_id FROM history)
SELECT h.state_id, h.home_id, e.entity_id,
       CASE WHEN e.entity_id = h.entity_id THEN h.state_norm END AS state
FROM history h JOIN ents e ON h.home_id = e.home_id"""

# As-of source per (history row, home entity): latest row at or below, else the first row.
_FILLED = _HISTORY + """,
ents AS (SELECT DISTINCT home_id, entity_id FROM history),
firsts AS (SELECT home_id, entity_id, min(state_id) AS first_id FROM history GROUP BY home_id, entity_id),
cells AS (
  SELECT h.state_id, h.home_id, h.entity_id AS own_entity, h.is_actuator AS own_is_actuator,
         h.ts AS own_ts, h.state_norm AS own_state, e.entity_id
  FROM history h JOIN ents e ON h.home_id = e.home_id),
asof_src AS (
  SELECT c.*, v.state_id AS below_id
  FROM cells c ASOF LEFT JOIN history v
    ON c.home_id = v.home_id AND c.entity_id = v.entity_id AND c.state_id >= v.state_id),
filled AS (
  SELECT a.*, coalesce(a.below_id, f.first_id) AS source_state_id
  FROM asof_src a JOIN firsts f ON a.home_id = f.home_id AND a.entity_id = f.entity_id),
filled_states AS (
  SELECT f.*, v.state_norm AS state, v.is_numeric
  FROM filled f JOIN history v ON v.state_id = f.source_state_id)"""

FILL_STATES_SQL = "WITH" + _FILLED + """
SELECT state_id, home_id, entity_id, state, source_state_id FROM filled_states"""

STATES_AS_OF_SQL = "WITH" + _HISTORY + """,
ents AS (SELECT DISTINCT home_id, entity_id FROM history),
cells AS (
  SELECT h.state_id, h.home_id, h.entity_id AS actuator, e.entity_id
  FROM history h JOIN ents e ON h.home_id = e.home_id
  WHERE h.is_actuator AND e.entity_id <> h.entity_id),
asof_src AS (
  SELECT c.*, v.state_id AS source_state_id, v.state_norm AS state
  FROM cells c ASOF LEFT JOIN history v
    ON c.home_id = v.home_id AND c.entity_id = v.entity_id AND c.state_id > v.state_id)
SELECT state_id, home_id, actuator, entity_id, state, source_state_id FROM asof_src"""

_WEIGHTED = """
weighted AS (
  SELECT state_id, home_id, entity_id,
         CAST(CASE WHEN state_norm = lag(state_norm) OVER (PARTITION BY home_id, entity_id
                                                          ORDER BY ts ASC NULLS LAST, state_id)
                   THEN 1 ELSE 3 END AS TINYINT) AS change_weight
  FROM history WHERE is_actuator)"""

CHANGE_WEIGHT_SQL = "WITH" + _HISTORY + "," + _WEIGHTED + """
SELECT state_id, home_id, entity_id, change_weight FROM weighted"""

# Long training cells: one per (actuator row with a time, home entity).
_TRAINING = _FILLED + "," + _WEIGHTED + """,
train_cells AS (
  SELECT f.home_id, f.state_id, f.own_entity AS actuator, f.own_ts AS ts,
         CAST(CASE WHEN f.own_state = 'on' THEN 1 ELSE 0 END AS TINYINT) AS label,
         w.change_weight,
         CAST(hour(f.own_ts) AS INTEGER) AS hour, CAST(isodow(f.own_ts) - 1 AS INTEGER) AS weekday,
         f.entity_id, f.is_numeric, f.state,
         CASE WHEN f.is_numeric THEN f.entity_id ELSE f.entity_id || '_' || f.state END AS key,
         CASE WHEN f.is_numeric THEN coalesce(""" + _DECIMAL.format(x="f.state") + """, 0.0) ELSE 1.0 END AS value
  FROM filled_states f JOIN weighted w ON w.state_id = f.state_id
  WHERE f.own_is_actuator AND f.own_ts IS NOT NULL),
training AS (
  SELECT home_id, state_id, actuator, ts, label, change_weight, hour, weekday,
         map_from_entries(list({'k': key, 'v': value})) AS features
  FROM train_cells GROUP BY ALL),
vocab_entries AS (
  SELECT DISTINCT home_id, entity_id AS feature, CASE WHEN NOT is_numeric THEN state END AS category
  FROM train_cells
  UNION SELECT DISTINCT home_id, 'hour', CAST(hour AS VARCHAR) FROM train_cells
  UNION SELECT DISTINCT home_id, 'weekday', CAST(weekday AS VARCHAR) FROM train_cells),
vocab AS (
  SELECT home_id,
         CAST(row_number() OVER (PARTITION BY home_id ORDER BY name, feature) - 1 AS INTEGER) AS position,
         feature, category, name
  FROM (SELECT *, CASE WHEN category IS NULL THEN feature ELSE feature || '_' || category END AS name
        FROM vocab_entries))"""

BUILD_TRAINING_TABLE_SQL = "WITH" + _TRAINING + """
SELECT home_id, state_id, actuator, ts, label, change_weight, hour, weekday, features FROM training"""

FIT_VOCABULARY_SQL = "WITH" + _TRAINING + """
SELECT home_id, position, feature, category, name FROM vocab"""

ONE_HOT_SQL = "WITH" + _TRAINING + """,
row_keys AS (
  SELECT home_id, state_id, key, value FROM train_cells
  UNION ALL SELECT DISTINCT home_id, state_id, 'hour_' || hour, 1.0 FROM train_cells
  UNION ALL SELECT DISTINCT home_id, state_id, 'weekday_' || weekday, 1.0 FROM train_cells),
grid AS (
  SELECT t.state_id, t.home_id, v.position, coalesce(k.value, 0.0) AS value
  FROM (SELECT DISTINCT home_id, state_id FROM train_cells) t
  JOIN vocab v ON v.home_id = t.home_id
  LEFT JOIN row_keys k ON k.state_id = t.state_id AND k.key = v.name)
SELECT state_id, home_id, list(value ORDER BY position) AS vector FROM grid GROUP BY state_id, home_id"""

EXCLUDE_OWN_FEATURES_SQL = "WITH" + _TRAINING + """
SELECT a.home_id, a.actuator, v.position, v.feature, v.category
FROM (SELECT DISTINCT home_id, actuator FROM training) a JOIN vocab v ON v.home_id = a.home_id
WHERE v.feature IN ('hour', 'weekday') OR v.feature <> a.actuator"""

TRAINABLE_ACTUATORS_SQL = "WITH" + _TRAINING + """,
counts AS (SELECT home_id, actuator, count(*) AS n, sum(label) AS pos FROM training GROUP BY ALL),
t AS (
  SELECT c.home_id, c.entity_id AS actuator, coalesce(n.n, 0) AS rows, coalesce(n.pos, 0) AS positives
  FROM (SELECT DISTINCT home_id, entity_id FROM catalog WHERE role = 'actuator') c
  LEFT JOIN counts n ON n.home_id = c.home_id AND n.actuator = c.entity_id)
SELECT home_id, actuator, CAST(rows AS BIGINT) AS rows, CAST(positives AS BIGINT) AS positives,
       reason IS NULL AS trainable, reason
FROM (SELECT *, CASE WHEN rows = 0 THEN 'no_rows' WHEN rows < 30 THEN 'too_few_rows'
                     WHEN positives = 0 OR positives = rows THEN 'one_label' END AS reason FROM t)"""

RECENCY_WEIGHT_SQL = "WITH" + _TRAINING + """,
r AS (
  SELECT state_id, home_id, actuator, change_weight,
         row_number() OVER (PARTITION BY home_id, actuator ORDER BY ts, state_id) - 1 AS i,
         count(*) OVER (PARTITION BY home_id, actuator) AS n
  FROM training)
SELECT state_id, home_id, actuator,
       CASE WHEN n = 1 THEN 0.4 ELSE 0.4 + 0.3 * (pow(2.0, 0.5 * i / (n - 1)) - 1) / (sqrt(2) - 1) END AS recency,
       change_weight * CASE WHEN n = 1 THEN 0.4
                            ELSE 0.4 + 0.3 * (pow(2.0, 0.5 * i / (n - 1)) - 1) / (sqrt(2) - 1) END AS weight
FROM r"""

# The seeded split ranks rows by md5 of '<seed>:<state_id>'; seed 42 here.
_SPLIT = _TRAINING + """,
ok AS (
  SELECT home_id, actuator FROM training GROUP BY ALL
  HAVING count(*) >= 30 AND sum(label) > 0 AND sum(label) < count(*)),
split AS (
  SELECT t.state_id, t.home_id, t.actuator, t.label,
         CASE WHEN row_number() OVER (PARTITION BY t.home_id, t.actuator
                                      ORDER BY md5('42:' || t.state_id), t.state_id)
                   <= (count(*) OVER (PARTITION BY t.home_id, t.actuator) * 3 + 9) // 10
              THEN 'test' ELSE 'train' END AS split
  FROM training t SEMI JOIN ok ON ok.home_id = t.home_id AND ok.actuator = t.actuator)"""

RANDOM_SPLIT_SQL = "WITH" + _SPLIT + """
SELECT state_id, home_id, actuator, split FROM split"""

BASE_RATE_SQL = "WITH" + _SPLIT + """
SELECT home_id, actuator, count(*) AS train_rows, CAST(sum(label) AS BIGINT) AS positives,
       sum(label) / count(*) AS base_rate
FROM split WHERE split = 'train' GROUP BY ALL"""

# Every device's state just before each on or off of a listed actuator, then the
# best single question about it: one state against all others, or a reading up to some value.
SUGGEST_SENSORS_SQL = "WITH" + _CATALOG + """,
r AS (
  SELECT s.state_id, s.home_id, m.entity_id, s.state
  FROM states s JOIN states_meta m ON s.metadata_id = m.metadata_id
  WHERE s.state IS NOT NULL AND s.state <> 'unavailable'),
e AS (
  SELECT r.home_id, r.entity_id AS actuator, r.state_id, r.state = 'on' AS is_on
  FROM r JOIN listed l ON l.home_id = r.home_id AND l.entity_id = r.entity_id
  WHERE l.is_actuator AND r.state IN ('on', 'off')),
d AS (SELECT DISTINCT home_id, entity_id, ends_with(entity_id, '_lux') AS is_reading FROM r),
p AS (SELECT e.*, d.entity_id, d.is_reading FROM e JOIN d ON d.home_id = e.home_id AND d.entity_id <> e.actuator),
seen AS (
  SELECT p.*, r.state FROM p ASOF LEFT JOIN r
  ON p.home_id = r.home_id AND p.entity_id = r.entity_id AND p.state_id > r.state_id),
v AS (
  SELECT home_id, actuator, entity_id, is_reading, count(*) AS n, count(*) FILTER (WHERE is_on) AS k,
         CASE WHEN NOT is_reading THEN CASE WHEN state IS NULL OR state IN ('', 'unknown') THEN 'off' ELSE state END END AS text,
         CASE WHEN is_reading THEN coalesce(""" + _DECIMAL.format(x="state") + """, 0) END AS reading
  FROM seen GROUP BY ALL),
g AS (
  SELECT a.home_id, a.actuator, a.entity_id, a.text, a.reading,
         sum(b.n) FILTER (WHERE b.text = a.text OR b.reading <= a.reading)::DOUBLE AS n,
         sum(b.k) FILTER (WHERE b.text = a.text OR b.reading <= a.reading)::DOUBLE AS k,
         sum(b.n)::DOUBLE AS total, sum(b.k)::DOUBLE AS ons
  FROM v a JOIN v b ON a.home_id = b.home_id AND a.actuator = b.actuator AND a.entity_id = b.entity_id
  GROUP BY ALL)
SELECT g.home_id, g.actuator, g.entity_id, bool_or(l.entity_id IS NOT NULL) AS configured,
       CAST(max(total) AS BIGINT) AS events,
       round(greatest(max(CASE WHEN n < total THEN 2 * ons / total * (1 - ons / total)
         - n / total * 2 * k / n * (1 - k / n)
         - (total - n) / total * 2 * (ons - k) / (total - n) * (1 - (ons - k) / (total - n)) ELSE 0 END), 0), 9) AS gain
FROM g LEFT JOIN listed l ON l.home_id = g.home_id AND l.entity_id = g.entity_id
GROUP BY g.home_id, g.actuator, g.entity_id"""
