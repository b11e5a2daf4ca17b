"""Build modified copies of the sample tables and a small synthetic classification dataset."""

import random

import duckdb

TABLES = (
    "passengers",
    "bookings",
    "outcomes",
    "questionnaires",
    "train_lines",
    "run_settings",
)

# All of these rows are synthetic test data, including the malformed JSON documents and CSV lines.
_EDGE_CASE_SQL = r"""
    UPDATE passengers SET ticket = 'BULK', route_id = 7 WHERE passenger_id % 3 = 0;
    UPDATE passengers SET remarks = repeat('long ', 400) || passenger_id % 2
        WHERE passenger_id % 4 = 1;
    INSERT INTO passengers (passenger_id) VALUES (-7), (9223372036854775807);
    INSERT INTO passengers (passenger_id, survived, full_name, port, cabin_type, age, drill_score)
    VALUES (-1, 1, '', 'Ａ', '', 'NaN', '-0.0'), (-2, 0, '0', '🚢', '0', 0.999, -0.9),
        (-3, NULL, 'it''s \', ' ', 'it''s \', 'Infinity', 1e-300);

    UPDATE bookings SET ticket = 'NEVER SEEN' WHERE message_id % 3 = 0;
    UPDATE bookings SET passenger_id = 5 WHERE message_id % 4 = 0;
    INSERT INTO bookings (message_id, passenger_id, received_at)
    VALUES (-1, NULL, '2024-03-01'), (-2, -7, '2024-03-01'), (-3, -99, '2024-03-01');
    INSERT INTO bookings (message_id, passenger_id, booked_at, received_at, age, fare, balance)
    VALUES (-4, -98, '1969-12-31 23:59:59', '2024-03-01', '-Infinity', 2147483647.9, -2147483649);
    INSERT INTO bookings SELECT * FROM bookings WHERE message_id % 5 = 0;

    INSERT INTO outcomes (report_id, passenger_id, received_at, survived)
    VALUES (-3, -99, '2024-03-01', 0), (-2, -99, '2024-03-01', 1), (-1, -99, '2024-03-01', NULL),
        (-4, NULL, '2024-03-01', 1), (-5, -1, '2024-03-01', 0), (-6, -97, '2024-03-01', 1);
    INSERT INTO outcomes SELECT * FROM outcomes WHERE report_id % 5 = 0;

    INSERT INTO questionnaires SELECT q.* FROM (FROM questionnaires LIMIT 1) q, range(120);
    INSERT INTO questionnaires (response_id, verdict, spend01, spend02, spend04, wait_minutes, tip)
    VALUES (1, NULL, 'Infinity', -0.4, 'NaN', 'NaN', -0.5),
        (1, '', '-Infinity', 2147483647.5, 16777217, 'Infinity', 9999999.99),
        (2, '0', -2147483648.5, 2147483648, 0.1, 0.1, NULL);

    INSERT INTO train_lines
    SELECT -place, 'late 50% "ü".csv', place, line FROM (
        SELECT unnest(lines) AS line, generate_subscripts(lines, 1) AS place
        FROM (SELECT [(SELECT any_value(line_text) FROM train_lines WHERE line_no = 1),
            '', ',,,,,,,,,,,,,', '+7,"1",-0,"Back, Slash\",male,.5,007,#1,1e2,"", x ,9., 1,TRUE',
            '8,0', '9,0,1,"A, B",male,1,1,t,1,c,p,1,2147483648,false',
            '10,0,1,"A, B",male,1,1,t,3e10,c,p,1,1,false,more,"and, more"'] AS lines));

    INSERT INTO run_settings VALUES
        (-1, NULL, '[{"target_column": "survived", "algorithm_list": []}]'), (-2, NULL, 'null'),
        (-3, NULL, '{"target_column": "survived", "algorithm_list": [{"name": "LinearSVC"}]} x'),
        (-4, NULL, '{''target_column'': ''survived'', ''algorithm_list'': []}'),
        (-5, NULL, '{"target_column": "AGE", "algorithm_list": {"name": "NaiveBayes"}}'),
        (-6, NULL, '{"target_column": "insured", "algorithm_list": "[]"}'),
        (-7, NULL,
            ' {"target_column": "Fare", "algorithm_list": [null, 3, {"name": "LinearSVC"}]}'),
        (-8, NULL, '{"target_column": 5, "algorithm_list": [{"name": "GBTClassifier"}]}'),
        (-9, NULL, '{"target_column": "sex", "algorithm_list": [{"name": 5}]}'), (-10, NULL, '{}');
"""


VOYAGE_SCHEMA = (
    "id bigint, late string, berth string, wind int, load double, port string, hull int"
)


def generate_voyages(num_rows=400):
    """Generate rows with two feature-dependent targets, noise, nulls and a constant column."""
    rng, rows = random.Random(7), []
    for voyage_id in range(num_rows):
        wind = rng.randrange(12)
        load = rng.uniform(-20, 100)
        port = rng.choice(["north", "north", "south", "", None])
        is_late = wind + 4 * (port == "south") + rng.gauss(0, 1.5) > 7
        berth = "abc"[(load > 10) + (load + rng.gauss(0, 5) > 70)]
        rows.append(
            (voyage_id, "yes" if is_late else "no", berth, wind or None, load, port, 1)
        )
    return rows


def write_altered_tables(source, destination, *statements):
    """Apply DuckDB statements to copies of the source tables and write them to `destination`."""
    with duckdb.connect() as conn:
        for table in TABLES:
            conn.execute(f"CREATE TABLE {table} AS FROM '{source}/{table}.parquet'")
        for statement in statements:
            conn.execute(statement)
        for table in TABLES:
            conn.execute(f"COPY {table} TO '{destination}/{table}.parquet'")
    return str(destination)


def write_edge_case_tables(source, destination):
    """Copy the tables, adding hot keys, duplicates, extreme values, unusual text and null rows."""
    return write_altered_tables(source, destination, _EDGE_CASE_SQL)
