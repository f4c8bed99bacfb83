"""Recorder-table jobs against their reference SQL, on the small and the odd tables."""

import pytest

from hearth.plans import history_jobs as J
from hearth.plans import history_sql as S
from tests.compare import assert_same, duck

CASES = [
    ("device_catalog", S.DEVICE_CATALOG_SQL),
    ("select_devices", S.SELECT_DEVICES_SQL),
    ("drop_unavailable", S.DROP_UNAVAILABLE_SQL),
    ("resolve_entities", S.RESOLVE_ENTITIES_SQL),
    ("active_entities", S.ACTIVE_ENTITIES_SQL),
    ("reconcile_devices", S.RECONCILE_DEVICES_SQL),
    ("cap_history", S.CAP_HISTORY_SQL),
    ("load_history", S.LOAD_HISTORY_SQL),
    ("order_history", S.ORDER_HISTORY_SQL),
    ("normalize_states", S.NORMALIZE_STATES_SQL),
    ("binarize_label", S.BINARIZE_LABEL_SQL),
    ("calendar_features", S.CALENDAR_FEATURES_SQL),
    ("compact_types", S.COMPACT_TYPES_SQL),
    ("validate_features", S.VALIDATE_FEATURES_SQL),
    ("pivot_states", S.PIVOT_STATES_SQL),
    ("fill_states", S.FILL_STATES_SQL),
    ("states_as_of", S.STATES_AS_OF_SQL),
    ("change_weight", S.CHANGE_WEIGHT_SQL),
    ("build_training_table", S.BUILD_TRAINING_TABLE_SQL),
    ("fit_vocabulary", S.FIT_VOCABULARY_SQL),
    ("one_hot", S.ONE_HOT_SQL),
    ("exclude_own_features", S.EXCLUDE_OWN_FEATURES_SQL),
    ("trainable_actuators", S.TRAINABLE_ACTUATORS_SQL),
    ("random_split", S.RANDOM_SPLIT_SQL),
    ("base_rate", S.BASE_RATE_SQL),
    ("recency_weight", S.RECENCY_WEIGHT_SQL),
    ("suggest_sensors", S.SUGGEST_SENSORS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_root, folder, name, sql):
    data_dir = f"{data_root}/{folder}"
    assert_same(getattr(J, name)(spark, data_dir), duck(data_dir), sql)
