"""Per-actuator classifiers: inputs, fits, stored models and scores.

The history cap bounds an actuator's training rows, so each actuator is one
small problem. Its rows are gathered into one row, and the fits run inside
Spark tasks, thousands of actuators side by side. A fitted model is a row of
plain numbers that any job can read back and score with.
"""

from __future__ import annotations

from collections.abc import Iterator
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hearth.operators.common import spread
from hearth.operators.training import calendar_keys, exclude_own_features

KEY = ["home_id", "actuator"]

# Hyper-parameters of the four classifiers.
TREE_DEPTH, FOREST_DEPTH, FOREST_TREES = 7, 10, 100
MIN_LEAF, MIN_SPLIT = 3, 5
LOGISTIC_C, SVM_C, SVM_COMPONENTS = 0.5, 0.5, 100

NODE = "struct<tree:int,node:int,feature:int,threshold:double,impurity:double,rows:long,score:double>"
MODEL_SCHEMA = (
    "home_id long, actuator string, classifier_name string, feature_names array<string>, "
    f"gamma double, intercept double, weights array<double>, sigmoid array<double>, nodes array<{NODE}>, failure string"
)
NODES = pa.struct({
    "tree": pa.int32(), "node": pa.int32(), "feature": pa.int32(), "threshold": pa.float64(), "impurity": pa.float64(),
    "rows": pa.int64(), "score": pa.float64(),
})

#: What a model of any kind is scored with.
MODEL = ("gamma", "intercept", "weights", "sigmoid", "nodes")
SCORE_SCHEMA = (
    "home_id long, actuator string, classifier_name string, state_id long, label tinyint, score double, prediction tinyint"
)
PREDICTION_SCHEMA = (
    "event_id long, home_id long, actuator string, classifier_name string, score double, prediction tinyint"
)


def model_inputs(training: DataFrame, vocab: DataFrame, split: DataFrame, weights: DataFrame) -> DataFrame:
    """One row per trainable actuator: its ``feature_names`` and its ``samples``.

    A sample's features follow the home's vocabulary without the actuator's own
    entries, in position order. Rows held out of training need no weight.
    """
    name = F.concat_ws("_", "feature", "category")
    names = exclude_own_features(vocab, split.select(*KEY).distinct()).groupBy(*KEY).agg(
        F.sort_array(F.collect_list(F.struct("position", name.alias("name"))))["name"].alias("feature_names")
    )
    chosen = split.select("state_id", "split").join(weights.select("state_id", "weight"), "state_id", "left")
    # Compressed, the rows can look small enough to be broadcast to their names.
    rows = spread(training.join(chosen, "state_id"), KEY).join(names.hint("merge"), KEY)
    rows = rows.withColumn("_all", calendar_keys(rows))
    values = F.transform("feature_names", lambda n: F.coalesce(F.element_at("_all", n), F.lit(0.0)))
    sample = F.struct("state_id", F.col("label").cast("int").alias("label"), "split", "weight", values.alias("features"))
    return rows.groupBy(*KEY).agg(
        F.first("feature_names").alias("feature_names"), F.sort_array(F.collect_list(sample)).alias("samples")
    )


# ---------------------------------------------------------------- fits on one actuator's rows

def grow_tree(x: np.ndarray, y: np.ndarray, w: np.ndarray, depth: int, tries: int | None, rng) -> list[tuple]:
    """Weighted Gini tree as (node, feature, threshold, impurity, rows, score); node n has children 2n+1 and 2n+2."""
    out, todo, every, x = [], [(0, np.arange(len(y)))], np.arange(x.shape[1]), np.ascontiguousarray(x.T)
    weighted = w * y
    while todo:
        node, at = todo.pop()
        share = float(weighted[at].sum()) / float(w[at].sum())
        feature, threshold = -1, None
        if len(at) >= MIN_SPLIT and 0 < share < 1 and node + 1 < 1 << depth:
            columns = every if tries is None else rng.choice(len(every), tries, replace=False)
            found = _best_split(x[columns[:, None], at], weighted[at], w[at])
            if found:
                feature, threshold = int(columns[found[0]]), found[1]
                left = x[feature, at] <= threshold
                todo += [(2 * node + 2, at[~left]), (2 * node + 1, at[left])]
        out.append((node, feature, threshold, 2 * share * (1 - share), len(at), share))
    return out


def _best_split(x: np.ndarray, weighted: np.ndarray, w: np.ndarray) -> tuple[int, float] | None:
    """Feature (a row of ``x``) and threshold that leave the least impurity, both sides being large enough."""
    # Features that never vary here can't split.
    varied = np.flatnonzero((x != x[:, :1]).any(axis=1))
    first, last = MIN_LEAF - 1, len(w) - MIN_LEAF
    if first >= last or not len(varied):
        return None
    x = x[varied]
    order = np.argsort(x, axis=1, kind="stable")
    values = x[np.arange(len(x))[:, None], order]
    total, positive = w[order].cumsum(axis=1), weighted[order].cumsum(axis=1)
    left, left_positive = total[:, first:last], positive[:, first:last]
    right, right_positive = total[:, -1:] - left, positive[:, -1:] - left_positive
    gini = left_positive * (1 - left_positive / left) + right_positive * (1 - right_positive / right)
    gini[values[:, first + 1 : last + 1] == values[:, first:last]] = np.inf
    row, column = divmod(int(gini.T.argmin()), len(x))
    if not gini[column, row] < positive[0, -1] * (1 - positive[0, -1] / total[0, -1]) - 1e-12:
        return None
    row += first
    return int(varied[column]), float((values[column, row] + values[column, row + 1]) / 2)


def grow_forest(x: np.ndarray, y: np.ndarray, w: np.ndarray, trees: int, depth: int, tries: int, rng) -> pa.StructArray:
    """The nodes of ``trees`` trees by the rules of :func:`grow_tree`, each on as many rows drawn at random.

    All trees grow together, level by level: a forest on few rows has thousands
    of nodes, and to handle each alone would cost far more than its arithmetic.
    """
    codes, values = _numbered(x)
    at, group = rng.integers(0, len(y), trees * len(y)), np.repeat(np.arange(trees), len(y))
    tree, node, levels = np.arange(trees), np.zeros(trees, np.int64), []
    while len(tree):
        rows, total, positive = (np.bincount(group, of, len(tree)) for of in (None, w[at], (w * y)[at]))
        share = positive / total
        feature, threshold = np.full(len(tree), -1), np.full(len(tree), np.nan)
        wide = np.flatnonzero((rows >= MIN_SPLIT) & (share > 0) & (share < 1) & (node + 1 < 1 << depth))
        at, group = _rows_in(wide, at, group, len(tree))
        columns = _draw_columns(x.shape[1], tries, len(wide), rng)
        split, column, code, middle = _best_splits(columns, codes, values, at, group, w[at], (w * y)[at])
        feature[wide[split]], threshold[wide[split]] = column, middle
        levels.append((tree, node, feature, threshold, 2 * share * (1 - share), rows, share))
        at, group = _rows_in(split, at, group, len(wide))
        group = 2 * group + (codes[at, column[group]] > code[group])
        tree, node = np.repeat(tree[wide[split]], 2), (2 * node[wide[split], None] + [1, 2]).ravel()
    columns = [np.concatenate(level) for level in zip(*levels, strict=True)]
    order = np.lexsort(columns[1::-1])
    arrays = [pa.array(c[order], f.type, from_pandas=True) for c, f in zip(columns, NODES, strict=True)]
    return pa.StructArray.from_arrays(arrays, fields=list(NODES))


def _numbered(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``x`` with each column's distinct values numbered from the smallest, and the values by number and column."""
    order = np.argsort(x, axis=0, kind="stable")
    ordered, numbers = np.take_along_axis(x, order, 0), np.zeros(x.shape, np.int64)
    numbers[1:] = (ordered[1:] != ordered[:-1]).cumsum(axis=0)
    codes, values = np.empty_like(numbers), np.zeros_like(ordered)
    np.put_along_axis(codes, order, numbers, 0)
    values[numbers, np.arange(x.shape[1])] = ordered
    return codes, values


def _rows_in(kept: np.ndarray, at: np.ndarray, group: np.ndarray, groups: int) -> tuple[np.ndarray, np.ndarray]:
    """The rows of the ``kept`` groups, which are numbered anew."""
    place = np.full(groups, -1)
    place[kept] = np.arange(len(kept))
    group = place[group]
    return at[group >= 0], group[group >= 0]


def _draw_columns(width: int, tries: int, nodes: int, rng) -> np.ndarray:
    """For each node ``tries`` different columns in random order (Floyd's algorithm)."""
    drawn = np.empty((nodes, tries), np.int64)
    for i, last in enumerate(range(width - tries, width)):
        pick = rng.integers(0, last + 1, nodes)
        drawn[:, i] = np.where((drawn[:, :i] == pick[:, None]).any(axis=1), last, pick)
    return rng.permuted(drawn, axis=1)


def _best_splits(
    columns: np.ndarray, codes: np.ndarray, values: np.ndarray, at: np.ndarray, group: np.ndarray, w: np.ndarray, weighted: np.ndarray
) -> tuple[np.ndarray, ...]:
    """The nodes that a split improves, with its column, the last number on its left side and its threshold.

    Rows are counted by node, tried column and number; sums from the left then
    give the impurity of every split at once.
    """
    nodes, tries = columns.shape
    sizes = codes.max(axis=0)[columns.ravel()] + 1
    starts = sizes.cumsum() - sizes
    slot = (starts.reshape(nodes, tries)[group] + codes[at[:, None], columns[group]]).ravel()
    count = np.bincount(slot, minlength=sizes.sum())
    used = np.flatnonzero(count)
    of = np.repeat(np.arange(nodes * tries), sizes)[used]
    sums = np.stack([count[used], *(np.bincount(slot, np.repeat(v, tries), len(count))[used] for v in (w, weighted))])
    before = np.pad(sums.cumsum(axis=1), ((0, 0), (1, 0)))
    first, end = np.searchsorted(of, of), np.searchsorted(of, of, "right")
    left, right = before[:, 1:] - before[:, first], before[:, end] - before[:, 1:]
    able = np.flatnonzero((left[0] >= MIN_LEAF) & (right[0] >= MIN_LEAF))
    (_, total, positive), (_, other, other_positive) = left[:, able], right[:, able]
    gini = positive * (1 - positive / total) + other_positive * (1 - other_positive / other)
    both = positive + other_positive
    # Sums over many nodes are rounded, so a gain must be more than that.
    better = gini < both * (1 - both / (total + other)) - 1e-9
    able, gini = able[better], gini[better]
    node = of[able] // tries
    order = np.lexsort((gini, node))
    split, best = np.unique(node[order], return_index=True)
    best = able[order[best]]
    column, code = columns.ravel()[of[best]], (used - starts[of])
    return split, column, code[best], (values[code[best], column] + values[code[np.minimum(best + 1, len(code) - 1)], column]) / 2


#: Rows that are sent down the trees at once.
SCORED_ROWS = 4_096


def tree_scores(nodes: list[dict] | pa.StructArray, x: np.ndarray) -> np.ndarray:
    """Mean over the trees of the share of label 1 in the leaf that each row falls into."""
    nodes = nodes if isinstance(nodes, pa.StructArray) else pa.array(nodes, NODES)
    tree, node, feature, threshold, score = (
        nodes.field(f).to_numpy(zero_copy_only=False) for f in ("tree", "node", "feature", "threshold", "score")
    )
    key = tree.astype(np.int64) << 32 | node
    order = np.argsort(key)
    children = [order[np.searchsorted(key, key + node + side, sorter=order) % len(key)] for side in (1, 2)]
    roots, out = order[np.searchsorted(key, np.unique(tree).astype(np.int64) << 32, sorter=order)], []
    for start in range(0, len(x), SCORED_ROWS):
        part = x[start : start + SCORED_ROWS]
        at = np.tile(roots, (len(part), 1))
        inner = feature[at] >= 0
        while inner.any():
            row, column = np.nonzero(inner)
            here = at[row, column]
            left = part[row, feature[here]] <= threshold[here]
            at[row, column] = np.where(left, children[0][here], children[1][here])
            inner = feature[at] >= 0
        out.append(score[at].cumsum(axis=1)[:, -1] / len(roots))
    return np.concatenate(out) if out else np.zeros(0)


def sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -500, 500)))


def fit_logistic(x: np.ndarray, y: np.ndarray, w: np.ndarray, c: float) -> np.ndarray:
    """Intercept and weights that minimise the weighted log loss plus the squared weights over 2c (Newton's method)."""
    x = np.column_stack([np.ones(len(x)), x])
    penalty = np.append(1e-8, np.full(x.shape[1] - 1, 1 / c))
    b = np.zeros(x.shape[1])

    def loss(v):
        return (w * np.logaddexp(0, np.where(y > 0, -1, 1) * (x @ v))).sum() + (penalty * v * v).sum() / 2

    for _ in range(100):
        p = sigmoid(x @ b)
        slope = x.T @ (w * (p - y)) + penalty * b
        step = np.linalg.solve((x.T * (w * p * (1 - p))) @ x + np.diag(penalty), slope)
        size = 1.0
        while loss(b - size * step) > loss(b) and size > 1e-6:
            size /= 2
        b -= size * step
        if np.abs(size * step).max() < 1e-8:
            break
    return b


def fourier_features(x: np.ndarray, gamma: float) -> np.ndarray:
    """Random features whose products approximate a Gaussian kernel; the same for equal widths and sizes."""
    rng = np.random.default_rng(x.shape[1])
    turn = rng.normal(scale=np.sqrt(2 * gamma), size=(x.shape[1], SVM_COMPONENTS))
    return np.sqrt(2 / SVM_COMPONENTS) * np.cos(x @ turn + rng.uniform(0, 2 * np.pi, SVM_COMPONENTS))


def fit_margin(z: np.ndarray, y: np.ndarray, w: np.ndarray, c: float) -> np.ndarray:
    """Intercept and weights of a soft-margin classifier with squared hinge loss."""
    z, sign = np.column_stack([np.ones(len(z)), z]), np.where(y > 0, 1.0, -1.0)
    b, inside = np.zeros(z.shape[1]), np.ones(len(z), bool)
    ridge = np.diag(np.append(1e-8, np.ones(z.shape[1] - 1)))
    for _ in range(50):
        part = z[inside]
        b = np.linalg.solve(ridge + 2 * c * (part.T * w[inside]) @ part, 2 * c * part.T @ (w * sign)[inside])
        now = sign * (z @ b) < 1
        if (now == inside).all() or not now.any():
            break
        inside = now
    return b


def _fit(name: str, x: np.ndarray, y: np.ndarray, w: np.ndarray, seed: int) -> dict:
    rng = np.random.default_rng(seed)
    if name == "RandomForestClassifier":
        return {"nodes": grow_forest(x, y, w, FOREST_TREES, FOREST_DEPTH, max(1, int(np.sqrt(x.shape[1]))), rng)}
    if name == "DecisionTreeClassifier":
        nodes = grow_tree(x, y, w, TREE_DEPTH, None, rng)
        return {"nodes": pa.array([dict(zip(NODES.names, (0, *n), strict=True)) for n in nodes], NODES)}
    if name == "LogisticRegression":
        b = fit_logistic(x, y, w, LOGISTIC_C)
        return {"intercept": b[0], "weights": b[1:].tolist()}
    gamma = 1 / (x.shape[1] * (x.var() or 1.0))
    z = fourier_features(x, gamma)
    b = fit_margin(z, y, w, SVM_C)
    curve = fit_logistic((b[0] + z @ b[1:])[:, None], y, w, 100.0)
    return {"gamma": gamma, "intercept": b[0], "weights": b[1:].tolist(), "sigmoid": curve.tolist()}


def _one(value, kind: pa.DataType) -> pa.Array:
    """``value`` as a column of one row."""
    if isinstance(value, pa.Array):
        return pa.ListArray.from_arrays(pa.array([0, len(value)], pa.int32()), value).cast(kind)
    return pa.array([value], kind)


def _try_fit(name: str, train: pa.StructArray, seed: int) -> dict:
    try:
        y, w = (train.field(field).to_numpy(zero_copy_only=False).astype(float) for field in ("label", "weight"))
        x = train.field("features").flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(train), -1)
        found = _fit(name, x, y, w, seed)
        if not np.isfinite(found.get("weights", 0)).all():
            raise ArithmeticError("the weights did not stay finite")
        return found
    except Exception as reason:
        return {"failure": repr(reason)}


def _score(model, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of label 1 and the model's own decision."""
    if model.classifier_name == "SVMClassifier":
        margin = model.intercept + fourier_features(x, model.gamma) @ model.weights
        return sigmoid(model.sigmoid[0] + model.sigmoid[1] * margin), margin > 0
    if model.classifier_name == "LogisticRegression":
        score = sigmoid(model.intercept + x @ model.weights)
    else:
        score = tree_scores(model.nodes, x)
    return score, score > 0.5


CLASSIFIERS = ("DecisionTreeClassifier", "LogisticRegression", "RandomForestClassifier", "SVMClassifier")


def fit_models(inputs: DataFrame, classifiers: tuple[str, ...] = CLASSIFIERS, seed: int = 42) -> DataFrame:
    """One model row per actuator and classifier, learned from its 'train' samples.

    An actuator whose training samples hold one label only has no model. A fit
    that fails leaves a row without a model and with the reason in ``failure``,
    and the others go on.
    """
    schema = to_arrow_schema(StructType.fromDDL(MODEL_SCHEMA))

    def fit(actuator: pa.Table) -> pa.Table:
        models = []
        for batch in actuator.to_batches():
            for i in range(len(batch)):
                samples = batch.column("samples").slice(i, 1).flatten()
                train = samples.filter(pc.equal(samples.field("split"), "train"))
                if len(pc.unique(train.field("label"))) == 2:
                    about = {name: batch.column(name)[i].as_py() for name in (*KEY, "feature_names")}
                    # Samples and forests are large as Python objects, so both stay arrays.
                    for c in classifiers:
                        model = about | {"classifier_name": c} | _try_fit(c, train, seed)
                        models.append(pa.RecordBatch.from_arrays([_one(model.get(f.name), f.type) for f in schema], schema=schema))
        return pa.Table.from_batches(models, schema)

    # A batch of rows would hold the samples of thousands of actuators; groups come one by one.
    rows = spread(inputs.select(*KEY, "feature_names", "samples"), KEY)
    return rows.groupBy(*KEY).applyInArrow(fit, MODEL_SCHEMA)


def score_rows(models: DataFrame, inputs: DataFrame, only_test: bool = True) -> DataFrame:
    """Score the samples of each actuator with each of its models.

    Actuators come one by one, their samples once for all models, so that a task
    holds little however many it gets.
    """
    schema = to_arrow_schema(StructType.fromDDL(SCORE_SCHEMA))

    def score(models: pa.Table, inputs: pa.Table) -> pa.Table:
        samples = [s for chunk in inputs["samples"].chunks if len(s := _samples(chunk, only_test))]
        rows = [batch.slice(i, 1) for batch in models.to_batches() for i in range(len(batch))]
        return pa.Table.from_batches([_scored(row, s).cast(schema) for row in rows for s in samples], schema)

    models = models.where("failure is null").select(*KEY, "classifier_name", *MODEL)
    samples = inputs.select(*[F.col(k).alias(f"of_{k}") for k in KEY], "samples")
    of = samples.columns[:2]
    return models.groupBy(*KEY).cogroup(spread(samples, of).groupBy(*of)).applyInArrow(score, SCORE_SCHEMA)


def predict(models: DataFrame, live: DataFrame) -> DataFrame:
    """Predict every actuator that has a model in ``models`` at each event of ``live`` features.

    Events travel as one row per home and day, so that a model is sent once for many events.
    """
    days = live.groupBy("home_id", F.date_trunc("day", "ts").alias("day")).agg(
        F.collect_list(F.struct("event_id", "features")).alias("events")
    )

    def sample(event):
        values = F.transform("feature_names", lambda n: F.coalesce(F.element_at(event["features"], n), F.lit(0.0)))
        none = F.lit(0).alias("label"), F.lit("test").alias("split")
        return F.struct(event["event_id"].alias("state_id"), *none, values.alias("features"))

    joined = models.where("failure is null").join(days, "home_id").withColumn("samples", F.transform("events", sample)).drop("events", "day")
    return score_samples(joined).select(
        F.col("state_id").alias("event_id"), *KEY, "classifier_name", "score", "prediction"
    )


def score_samples(rows: DataFrame, only_test: bool = True) -> DataFrame:
    """Score the ``samples`` of each row with the model that the row holds."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                samples = _samples(batch.column("samples").slice(i, 1), only_test)
                if len(samples):
                    yield _scored(batch.slice(i, 1), samples)

    return rows.select(*KEY, "classifier_name", *MODEL, "samples").mapInArrow(score, SCORE_SCHEMA)


def _samples(lists: pa.ListArray, only_test: bool) -> pa.StructArray:
    samples = lists.flatten()
    return samples.filter(pc.equal(samples.field("split"), "test")) if only_test else samples


def _scored(row: pa.RecordBatch, samples: pa.StructArray) -> pa.RecordBatch:
    """The samples' scores by the one model in ``row``."""
    model = SimpleNamespace(
        **{name: row.column(name)[0].as_py() for name in ("classifier_name", "gamma", "intercept", "sigmoid")},
        weights=row.column("weights").flatten().to_numpy(zero_copy_only=False), nodes=row.column("nodes").flatten(),
    )
    features = samples.field("features").flatten().to_numpy(zero_copy_only=False).astype(float)
    scores, decisions = _score(model, features.reshape(len(samples), -1))
    same = [pa.repeat(row.column(name)[0], len(samples)) for name in (*KEY, "classifier_name")]
    own = [samples.field("state_id"), samples.field("label").cast(pa.int8()), pa.array(scores, pa.float64())]
    return pa.RecordBatch.from_arrays(
        [*same, *own, pa.array(decisions.astype(np.int8))],
        [*KEY, "classifier_name", "state_id", "label", "score", "prediction"],
    )


def tree_nodes(models: DataFrame) -> DataFrame:
    """Every node of each decision tree, its split named by the actuator's features."""
    trees = models.where((F.col("classifier_name") == "DecisionTreeClassifier") & F.col("failure").isNull())
    nodes = trees.select(*KEY, "feature_names", F.explode("nodes").alias("n"))
    leaf = F.col("n.feature") < 0
    return nodes.select(
        *KEY,
        F.col("n.node").alias("node_id"),
        F.when(F.col("n.node") > 0, F.floor((F.col("n.node") - 1) / 2)).cast("int").alias("parent_id"),
        F.floor(F.log2(F.col("n.node") + 1)).cast("int").alias("depth"),
        leaf.alias("is_leaf"),
        F.when(~leaf, F.get("feature_names", F.col("n.feature"))).alias("feature"),
        F.col("n.threshold").alias("threshold"),
        F.col("n.impurity").alias("impurity"),
        F.col("n.rows").alias("rows"),
        F.col("n.score").alias("score"),
    )
