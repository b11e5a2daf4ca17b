"""Compare grid searches that share passes over a large table with separate MLlib fits."""

import gc
from collections import Counter
from dataclasses import replace
from uuid import uuid4

import numpy as np
import pytest

from tabpodium import Recipe, Split
from tabpodium.functions.vectors import for_mllib
from tabpodium.models import (
    base,
    catalog,
    forest,
    histogram_boosting,
    histogram_trees,
    perceptron,
)
from tabpodium.models.binning import FitSpec, merge_bin_edges
from tabpodium.models.blocks import MAX_GC_OBJECTS, input_blocks, summed
from tabpodium.models.boosting import evaluate_by_round
from tabpodium.models.stored_trees import ROOT, read_trees
from tabpodium.models.tuning import tune
from tabpodium.operators.metrics import compute_overall_metrics
from tabpodium.plans.training_set import TrainingSet
from tabpodium.sources.tables import cached
from tests.sample_tables import VOYAGE_SCHEMA, generate_voyages
from tests.support import get_physical_plan, collect_sorted_rows


@pytest.fixture(scope="module")
def prepared(table, tmp_path_factory):
    def build(target):
        df = table(generate_voyages(3000), VOYAGE_SCHEMA)
        folder = str(tmp_path_factory.mktemp(target))
        data = TrainingSet.build(
            df, Recipe(target, ["id"]), Split("id", folds=2), folder
        )
        with cached(data.folds.rows):
            yield data

    return build


@pytest.fixture(scope="module")
def lateness(prepared):
    yield from prepared("late")


@pytest.fixture(scope="module")
def berths(prepared):
    yield from prepared("berth")


@pytest.fixture
def search(spark, monkeypatch):
    """Return a function that tunes on the large- or small-table path and counts Spark jobs."""

    def run_search(classifier, data, large):
        monkeypatch.setattr(base, "LARGE_VALUES", 0 if large else np.inf)
        sc, job_group = spark.sparkContext, uuid4().hex
        sc.setLocalProperty("spark.jobGroup.id", job_group)
        try:
            tuned = tune(classifier.trainer(data.folds, seed=5), classifier.grid)
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        return tuned, len(sc.statusTracker().getJobIdsForGroup(job_group))

    return run_search


def assert_same_outputs(model, expected, df, tolerance):
    outputs = [
        collect_sorted_rows(m.transform(df).drop("features")) for m in (model, expected)
    ]
    np.testing.assert_allclose(*outputs, atol=tolerance, rtol=0)


def test_shared_pass_boosting_matches_mllib_in_fewer_jobs(
    spark, search, lateness, monkeypatch, folder
):
    monkeypatch.setattr(histogram_boosting, "ROUNDS_PER_LINEAGE", 3)
    classifier = catalog.BOOSTED_TREES.trying(maxIter=[1, 10])
    tuned, job_count = search(classifier, lateness, large=True)
    expected, baseline_job_count = search(classifier, lateness, large=False)
    assert job_count < baseline_job_count
    assert tuned.params == expected.params
    # Splits that divide the training rows identically tie, but may route other rows differently.
    assert [s.f1 for s in tuned.scores] == pytest.approx(
        [s.f1 for s in expected.scores], abs=5e-3
    )
    tuned.model.save(spark, folder)
    train_df = lateness.rows.filter("side = 'train'").select("id", "features")
    assert_same_outputs(
        catalog.load_model(spark, folder), expected.model, train_df, 1e-8
    )


def test_per_fold_boosting_matches_mllib_regardless_of_task_count(
    spark, lateness, monkeypatch
):
    monkeypatch.setattr(histogram_boosting, "ROUNDS_PER_LINEAGE", 2)
    trainer = catalog.BOOSTED_TREES.trainer(lateness.folds)
    grid = [{"maxIter": 4}]
    (model,), _ = trainer.fit_together(grid, [0, None])
    monkeypatch.setattr(histogram_boosting, "FEWEST_VALUES", 100)
    ((parallel_model,),), (expected,) = trainer.fit_together(
        grid, [0]
    ), trainer.fit_grid(grid, without=0)
    assert_same_outputs(
        model, parallel_model, lateness.rows.select("id", "features"), 0
    )
    # In MLlib, rounding error breaks ties between splits, after which the models diverge.
    nodes_compared, tied = 0, False
    for tree, expected_tree in zip(
        *(read_trees(spark, m.fitted) for m in (model, expected))
    ):
        node_ids = [] if tied else [ROOT]
        for node_id in node_ids:
            node, expected_node = tree[node_id], expected_tree[node_id]
            stats = [
                (n.prediction, n.impurity, max(n.gain, 0), *n.stats)
                for n in (node, expected_node)
            ]
            np.testing.assert_allclose(*stats, rtol=1e-7, atol=1e-8)
            if node.slot >= 0 and (node.slot, node.left) == (
                expected_node.slot,
                expected_node.left,
            ):
                node_ids += [2 * node_id, 2 * node_id + 1]
            else:
                tied |= node.slot >= 0
        nodes_compared += len(node_ids)
    assert nodes_compared > 63


def test_perceptron_weights_match_mllib(berths):
    trainer = catalog.PERCEPTRON.trainer(berths.folds)
    for held_out_fold, (model,) in zip(
        [None, 1], trainer.fit_together([{"maxIter": 8}], [None, 1])
    ):
        # MLlib averages over blocks, so rows are weighted equally only if block sizes are equal.
        (expected,) = trainer.fit_grid([{"maxIter": 8, "blockSize": 1}], held_out_fold)
        weights = (m.fitted.weights.toArray() for m in (model, expected))
        np.testing.assert_allclose(*weights, atol=1e-6)
        assert_same_outputs(model, expected, berths.rows.select("id", "features"), 1e-6)


def assert_same_search_in_fewer_jobs(search, classifier, data, folder, tolerance):
    tuned, job_count = search(classifier, data, large=True)
    expected, baseline_job_count = search(classifier, data, large=False)
    assert job_count < baseline_job_count
    assert (tuned.params, tuned.scores) == (expected.params, expected.scores)
    tuned.model.save(data.rows.sparkSession, folder)
    loaded = catalog.load_model(data.rows.sparkSession, folder)
    feature_names = data.preparation.features
    assert_same_outputs(
        loaded, expected.model, data.rows.select("id", "features"), tolerance
    )
    for row, expected_row in zip(
        loaded.explain(feature_names),
        expected.model.explain(feature_names),
        strict=True,
    ):
        assert row == expected_row._replace(
            value=pytest.approx(expected_row.value, abs=tolerance)
        )


@pytest.mark.parametrize("target", ["lateness", "berths"])
def test_logistic_regression_search_shares_passes(request, search, folder, target):
    classifier = catalog.LOGISTIC_REGRESSION.trying(maxIter=[1, 7])
    data = request.getfixturevalue(target)
    assert_same_search_in_fewer_jobs(search, classifier, data, folder, 1e-8)


def test_evaluate_by_round_computes_metrics_without_explode(table, folder, capsys):
    recipe = Recipe("late", ["id"], scale=False, text_as_categories=True)
    df = Split("id").assign(table(generate_voyages(), VOYAGE_SCHEMA))
    unseen_port_expr = "if(side = 'test' AND id % 3 = 0, 'far', port) AS port"
    df = df.selectExpr("* EXCEPT (port, side, fold)", unseen_port_expr)
    data = TrainingSet.build(df, recipe, Split("id"), folder, fit_on_train=True)
    models = catalog.BOOSTED_TREES.trainer(data.folds).fit_grid(
        [{"maxIter": 1}, {"maxIter": 2}]
    )
    curve_df = evaluate_by_round(models[-1].fitted, data.rows)
    assert "posexplode" not in get_physical_plan(curve_df, capsys)
    for point, model in zip(sorted(curve_df.collect()), models, strict=True):
        expected = compute_overall_metrics(model.transform(data.test_rows)).first()
        assert (point.test_accuracy, point.test_f1) == (
            expected.accuracy,
            expected.weighted_f1,
        )
        assert (point.total_rows, point.test_rows) == (400, data.test_size)


def test_one_vs_rest_search_shares_passes(search, berths, folder):
    classifier = catalog.ONE_VS_REST.trying(maxIter=[4])
    assert_same_search_in_fewer_jobs(search, classifier, berths, folder, 1e-8)


def test_shared_pass_fit_converges_like_mllib_and_excludes_absent_class(berths):
    trainer = catalog.ONE_VS_REST.trainer(replace(berths.folds, classes=4))
    ((model,),) = trainer.fit_together([{"regParam": 0.1}], [0])
    (expected,) = trainer.fit_grid([{"regParam": 0.1}], without=0)
    assert model.intercepts[3] == -np.inf
    assert {
        row[berths.preparation.features.index("hull")] for row in model.weights
    } == {0}
    np.testing.assert_allclose(model.intercepts, expected.intercepts, atol=1e-6)
    np.testing.assert_allclose(model.weights, expected.weights, atol=1e-6)


def test_rare_class_intercept_matches_mllib(spark):
    df = spark.range(0, 20_000, 1, 1).selectExpr(
        "double(id != 77) AS label",
        "array(sin(id), cos(id * id), id % 7) AS features",
        "0 AS fold",
    )
    trainer = catalog.ONE_VS_REST.trainer(base.Folds(for_mllib(df), [20_000], 1, 3))
    ((model,),) = trainer.fit_together([{"regParam": 0.1}], [None])
    (expected,) = trainer.fit_grid([{"regParam": 0.1}])
    np.testing.assert_allclose(model.intercepts, expected.intercepts, atol=1e-6, rtol=0)


def test_rejects_infinite_feature_values(table):
    rows = [(0.0, [1.0], 0), (1.0, [np.inf], 0)]
    folds = base.Folds(
        table(rows, "label double, features array<double>, fold int"), [2], 2, 1
    )
    with pytest.raises(Exception, match="NaN or infinite"):
        catalog.ONE_VS_REST.trainer(folds).fit_together([{"regParam": 0.1}], [None])


def test_truncated_deep_forest_matches_shallow_forest(spark, berths, folder):
    trainer = catalog.RANDOM_FOREST.trainer(berths.folds, seed=5)
    grid = catalog.RANDOM_FOREST.grid
    (models,), feature_names = (
        trainer.fit_together(grid, [1]),
        berths.preparation.features,
    )
    models[1].save(spark, folder)
    models[1] = catalog.load_model(spark, folder)
    for model, expected in zip(models, trainer.fit_grid(grid, without=1), strict=True):
        assert_same_outputs(model, expected, berths.rows.select("id", "features"), 0)
        assert model.explain(feature_names) == expected.explain(feature_names)


@pytest.mark.parametrize("target", ["lateness", "berths"])
def test_decision_tree_search_shares_passes_across_bins_and_folds(
    request, search, folder, target
):
    data = request.getfixturevalue(target)
    assert_same_search_in_fewer_jobs(search, catalog.DECISION_TREE, data, folder, 0)


@pytest.fixture(scope="module")
def noisy_folds(spark):
    """Return folds larger than the binning sample, with negative, sparse and constant features."""
    df = spark.range(0, 30_000, 1, 3).selectExpr(
        "id",
        "double(sin(id) + (id % 7) / 7 + cos(id * id) / 2 > 0.5) AS label",
        "array(sin(id), id % 7, if(id % 5 = 0, cos(id * 3), 0), 1) AS features",
        "int(id DIV 5000 % 2) AS fold",
    )
    return base.Folds(for_mllib(df), [15_000, 15_000], 2, 4)


def test_trees_with_shared_binning_sample_match_mllib(noisy_folds):
    trainer = catalog.DECISION_TREE.trainer(noisy_folds, seed=5)
    grid = [{"maxBins": 10}, {"maxBins": 100}]
    _, models = trainer.fit_together(grid, [None, 1])
    for model, expected in zip(models, trainer.fit_grid(grid, without=1), strict=True):
        assert_same_outputs(
            model, expected, noisy_folds.rows.select("id", "features"), 0
        )


def test_shared_pass_forests_match_mllib_accuracy(
    spark, noisy_folds, monkeypatch, folder
):
    trainer = catalog.RANDOM_FOREST.trainer(noisy_folds, seed=5)
    grid = [{"maxDepth": 2}, {"maxDepth": 7}]
    held_out_df = noisy_folds.held_out(1)
    (expected,) = trainer.fit_grid(grid[1:], without=1)
    monkeypatch.setattr(forest, "HISTOGRAM_ROWS", 0)
    monkeypatch.setattr(
        trainer, "run_estimator", lambda *_: pytest.fail("a fold was fitted alone")
    )
    _, (shallow_model, deep_model) = trainer.fit_together(grid, [None, 1])
    deep_model.save(spark, folder)
    models = catalog.load_model(spark, folder), expected
    accuracy, expected_accuracy = (
        compute_overall_metrics(m.transform(held_out_df)).first().accuracy
        for m in models
    )
    assert accuracy == pytest.approx(expected_accuracy, abs=1)

    trees = read_trees(spark, deep_model.fitted)
    bootstrap_sizes = [tree[ROOT].rows for tree in trees]
    assert len(trees) == expected.fitted.getNumTrees
    assert np.mean(bootstrap_sizes) == pytest.approx(
        15_000, abs=4 * np.sqrt(15_000 / len(trees))
    )
    assert np.std(bootstrap_sizes) == pytest.approx(np.sqrt(15_000), rel=0.5)
    assert len({tree[ROOT].slot for tree in trees}) > 1
    assert max(map(max, read_trees(spark, shallow_model.fitted))) < 8

    monkeypatch.setattr(histogram_trees, "FEWEST_VALUES", 100)
    ((_, parallel_model),) = trainer.fit_together(grid, [1])
    assert read_trees(spark, parallel_model.fitted) == trees


def test_linear_svc_search_shares_passes(search, lateness, folder):
    assert_same_search_in_fewer_jobs(search, catalog.LINEAR_SVC, lateness, folder, 1e-8)


def test_perceptron_avoids_small_partitions_and_is_partition_invariant(
    noisy_folds, monkeypatch
):
    trainer = catalog.PERCEPTRON.trainer(noisy_folds)
    partition_counts = set()
    original_sum = perceptron.summed

    def record_partition_count(blocks, block_fn):
        partition_counts.add(blocks.getNumPartitions())
        return original_sum(blocks, block_fn)

    monkeypatch.setattr(perceptron, "summed", record_partition_count)
    ((model,),) = trainer.fit_together([{"maxIter": 3}], [None])
    assert partition_counts == {1}
    monkeypatch.setattr(perceptron, "FEWEST_VALUES", 100)
    ((parallel_model,),) = trainer.fit_together([{"maxIter": 3}], [None])
    assert model.fitted.weights == parallel_model.fitted.weights


@pytest.mark.parametrize("name", ["LogisticRegression", "LinearSVC", "NaiveBayes"])
def test_large_linear_searches_avoid_shuffle(lateness, monkeypatch, capsys, name):
    monkeypatch.setattr(base, "LARGE_VALUES", 0)
    with catalog.CLASSIFIERS_BY_NAME[name].trainer.arranged(lateness.folds) as folds:
        assert "Exchange" not in get_physical_plan(folds.rows, capsys)
        assert Counter(folds.rows.collect()) == Counter(lateness.folds.rows.collect())


def test_feature_bundling_does_not_change_boosted_trees(
    spark, noisy_folds, monkeypatch
):
    assert histogram_boosting._bundle_features([2, 63, 7, 40]) == [
        {1: 63, 2: 7, 0: 2},
        {3: 40},
    ]
    trainer = catalog.BOOSTED_TREES.trainer(noisy_folds)
    grid = [{"maxIter": 2}]
    bundled = trainer.fit_together(grid, [None, 1])
    monkeypatch.setattr(histogram_boosting, "CELLS_PER_BUNDLE", 0)
    monkeypatch.setattr(histogram_boosting, "EXACT_ROWS", 1)
    for (model,), (expected,) in zip(
        bundled, trainer.fit_together(grid, [None, 1]), strict=True
    ):
        assert read_trees(spark, model.fitted) == read_trees(spark, expected.fitted)


def test_block_aggregation_limits_gc_tracked_objects_on_workers(spark):
    blocks = spark.sparkContext.parallelize(range(2), 2)
    object_count, gc_enabled_count = summed(
        blocks, lambda _: np.array([len(gc.get_objects()), gc.isenabled()])
    )
    assert object_count < 2 * MAX_GC_OBJECTS
    assert gc_enabled_count == 2


@pytest.mark.parametrize("depth", [0, 2, 3, 9])
def test_vectorized_tree_traversal_matches_row_by_row_traversal(depth):
    rng = np.random.default_rng(depth)
    columns = rng.integers(256, size=(5, 300), dtype=np.uint8)
    row_indices = np.arange(1, 300, 2)
    split_features = rng.integers(5, size=2**depth)
    thresholds = rng.integers(256, size=2**depth)
    expected = []
    for row in row_indices:
        node_id = ROOT
        for _ in range(depth):
            node_id = 2 * node_id + int(
                columns[split_features[node_id], row] > thresholds[node_id]
            )
        expected.append(node_id - 2**depth)
    assert (
        histogram_trees._route_rows(
            columns, row_indices, split_features, thresholds
        ).tolist()
        == expected
    )


@pytest.mark.parametrize("values, most_bytes", [(10_007, 3.5), (10**9, 8.5)])
def test_cached_blocks_compress_repeated_values_losslessly(spark, values, most_bytes):
    features_expr = f"transform(sequence(0, 19), slot -> (20 * id + slot) % {values} / 7) AS features"
    df = spark.range(0, 5000, 1, 1).selectExpr(
        "double(id % 2) AS label", features_expr, "0 AS fold"
    )
    with input_blocks(base.Folds(df, [5000], 2, 20)) as blocks:
        ((_, _, columns),) = blocks.collect()
        rdd_info = max(
            spark.sparkContext._jsc.sc().getRDDStorageInfo(), key=lambda info: info.id()
        )
        assert 0 < rdd_info.memSize() < most_bytes * columns.size
    np.testing.assert_array_equal(columns.T.ravel(), np.arange(100_000) % values / 7)


def test_held_out_fold_does_not_read_other_folds(lateness, monkeypatch):
    monkeypatch.setattr(base, "LARGE_VALUES", 0)
    folds = lateness.folds.in_any_order()
    rows_per_file = [
        Counter(folds.held_out(k).selectExpr("input_file_name()").collect())
        for k in (0, 1)
    ]
    assert [counts.total() for counts in rows_per_file] == folds.sizes
    assert not rows_per_file[0].keys() & rows_per_file[1].keys()


def test_trees_with_identical_splits_compute_block_histogram_once(monkeypatch):
    fits = [FitSpec(None, [[0.5, 2.5]]), FitSpec(0, [[1.5]]), FitSpec(1, [[0.5, 1.5]])]
    edges = merge_bin_edges(fits)
    shape = (3, 2)
    calls = []
    lookups = [
        (fit.without, histogram_trees._compute_cell_offsets(edges, fit, shape))
        for fit in fits
    ]
    levels = [
        histogram_trees._build_level(fit, None, np.zeros((1, 1), int), {})
        for fit in range(3)
    ]
    block = 1, np.array([0, 1, 1, 0, 1]), np.array([[0, 1, 2, 3, 3]], np.uint8), None
    count_fn = histogram_trees._counts_up_to
    monkeypatch.setattr(
        histogram_trees, "_counts_up_to", lambda *a: calls.append(a) or count_fn(*a)
    )
    histograms = histogram_trees._build_shared_histograms(
        levels, lookups, shape, [block]
    )
    assert {key: counts[0, 0].tolist() for key, counts in histograms} == {
        0: [[1, 0], [0, 2], [1, 1]],
        1: [[1, 1], [1, 2], [0, 0]],
        2: [[0, 0], [0, 0], [0, 0]],
    }
    assert len(calls) == 1
