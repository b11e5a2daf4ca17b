"""DuckDB reference queries for the settings jobs."""

from tabpodium.jobs.profiling_sql import CLASS_COUNT_GATE

_GRIDS = """
    grids (classifier, iterations, penalty, smoothing, max_depth, bins) AS (VALUES
        ('LogisticRegression', [10, 15, 20], [], [], [], []),
        ('LinearSVC', [10, 10, 15, 15], [0.1, 0.01, 0.1, 0.01], [], [], []),
        ('NaiveBayes', [], [], [0, 0.2, 0.4, 0.6], [], []),
        ('RandomForestClassifier', [], [], [], [2, 5, 10], []),
        ('GBTClassifier', [10, 15, 50, 100], [], [], [], []),
        ('DecisionTreeClassifier', [], [], [], [], [10, 20, 40, 80, 100]),
        ('MultilayerPerceptronClassifier', [100], [], [], [], []))"""

_DOCUMENTS = """
    documents AS (
        SELECT run_id, coalesce(json_type(document) = 'OBJECT', false) AS is_object,
            document ->> '$.target_column' AS target,
            coalesce(json_type(document, '$.algorithm_list') = 'ARRAY', false) AS has_list,
            [entry ->> '$.name' FOR entry IN json_extract(document, '$.algorithm_list[*]')] AS names
        FROM (SELECT run_id, try_cast(settings_json AS JSON) AS document FROM run_settings))"""

SETTINGS_VALIDATION = f"""
    WITH {_GRIDS}, {_DOCUMENTS},
    targets AS (
        SELECT target_column, classes FROM ({CLASS_COUNT_GATE})
        UNION ALL SELECT 'passenger_id', count(*) FROM passengers),
    strangers AS (
        SELECT run_id, arg_min(name, place) AS stranger
        FROM (SELECT run_id, unnest(names) AS name, generate_subscripts(names, 1) AS place
            FROM documents)
        WHERE name NOT IN (SELECT classifier FROM grids) GROUP BY run_id)
    SELECT run_id, CASE
            WHEN NOT is_object THEN 'bad_json'
            WHEN target IS NULL THEN 'no_target'
            WHEN target_column IS NULL THEN 'unknown_target'
            WHEN NOT has_list THEN 'no_list'
            WHEN stranger IS NOT NULL THEN 'unknown_classifier'
            ELSE 'ok' END AS status,
        if(status = 'unknown_classifier', stranger, NULL) AS unknown_name,
        if(status = 'ok', list_count(names), NULL)::INTEGER AS classifiers,
        if(status = 'ok', classes, NULL) AS classes
    FROM documents
    LEFT JOIN strangers USING (run_id)
    LEFT JOIN targets ON target_column = lower(target)"""

SETTINGS_GRID_PLAN = f"""
    WITH {_GRIDS}, {_DOCUMENTS},
    entries AS (
        SELECT run_id, (generate_subscripts(names, 1) - 1)::INTEGER AS list_index,
            unnest(names) AS classifier
        FROM documents)
    SELECT run_id, list_index,
        unnest(range(len(iterations) + len(smoothing) + len(max_depth) + len(bins)))::INTEGER
            AS grid_point,
        classifier, unnest(iterations) AS iterations, unnest(penalty)::DOUBLE AS penalty,
        unnest(smoothing)::DOUBLE AS smoothing, unnest(max_depth) AS max_depth, unnest(bins) AS bins
    FROM entries JOIN grids USING (classifier)"""
