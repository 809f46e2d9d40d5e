"""DuckDB reference queries for the funding study, over views named after the source tables.

The queries share no code with the Spark jobs, so the two implementations cross-check each other.
"""

_CATEGORIES = (
    "school_metro primary_focus_subject primary_focus_area teacher_prefix poverty_level "
    "resource_type grade_level"
).split()
_LABEL_ENCODED_CATEGORIES = (
    "school_metro primary_focus_subject primary_focus_area secondary_focus_subject "
    "secondary_focus_area teacher_prefix school_state"
).split()
_FLAGS = ["school_charter", "school_magnet", "eligible_double_your_impact_match"]


def _format_each(template: str, names, separator: str = ", ") -> str:
    return separator.join(template.format(name) for name in names)


_LEVELS_TEMPLATE = """(
    SELECT coalesce(list(DISTINCT {0} ORDER BY {0}), []) FROM funding_projects WHERE {0} IS NOT NULL
) AS {0}_levels"""

LABELLED_PROJECTS = f"""
SELECT projectid, date_posted, {_format_each("{}", _CATEGORIES)}, total_price, students_reached,
    {_format_each("if({0} = 'f', 0, 1) AS {0}", _FLAGS)},
    if((epoch_us(datefullyfunded) - epoch_us(date_posted)) // 86400000000 > 60, 1, 0) AS target
FROM funding_projects
"""

_NULL_MASK = """
UNPIVOT (SELECT projectid AS project, COLUMNS(*) IS NULL FROM funding_projects)
ON COLUMNS(* EXCLUDE (project)) INTO NAME column_name VALUE is_null
"""

NULL_COUNTS = f"""
SELECT column_name, count(*) FILTER (is_null) AS null_rows, count(*) AS total_rows
FROM ({_NULL_MASK}) GROUP BY ALL
"""

MISSING_PATTERNS = f"""
SELECT null_pattern, null_columns, count(*) AS row_count FROM (
    SELECT count(*) FILTER (is_null)::INT AS null_columns,
        coalesce(string_agg(column_name, ',' ORDER BY column_name) FILTER (is_null), '')
            AS null_pattern
    FROM ({_NULL_MASK}) GROUP BY project
) GROUP BY ALL
"""

_PROFILED_COLUMNS = ["total_price", "students_reached", *_FLAGS, "target"]

PROJECT_PROFILE = f"""
SELECT column_name, count(x) AS n, count(*) - count(x) AS null_rows, avg(x) AS mean_value,
    stddev_samp(x) AS std_value, min(x) AS min_value, quantile_cont(x, 0.25) AS q1,
    median(x) AS median_value, quantile_cont(x, 0.75) AS q3, max(x) AS max_value,
    coalesce(nullif(corr(x, target), 'NaN'), 0) AS target_r
FROM (
    SELECT target, unnest({_PROFILED_COLUMNS}) AS column_name, unnest([{_format_each("{}", _PROFILED_COLUMNS)}]) AS x
    FROM ({LABELLED_PROJECTS})
) GROUP BY ALL
"""

CATEGORY_CODES = f"""
SELECT projectid, {_format_each("coalesce(list_position({0}_levels, {0}), 0) - 1 AS {0}", _LABEL_ENCODED_CATEGORIES)}
FROM (SELECT *, {_format_each(_LEVELS_TEMPLATE, _LABEL_ENCODED_CATEGORIES)} FROM funding_projects)
"""

_SPLIT_ASSIGNMENT_TEMPLATE = """
SELECT fold, projectid, if(date_posted <= train_end::TIMESTAMP, 'train', 'test') AS split_role,
    date_posted
FROM funding_projects JOIN (VALUES {}) folds (fold, train_end, test_start, test_end)
    ON date_posted BETWEEN TIMESTAMP '2012-01-01' AND train_end::TIMESTAMP
    OR date_posted BETWEEN test_start::TIMESTAMP AND test_end::TIMESTAMP
"""

EXPANDING_FOLDS = _SPLIT_ASSIGNMENT_TEMPLATE.format("""
    (0, '2012-06-30', '2012-07-01', '2012-12-31'),
    (1, '2012-12-31', '2013-01-01', '2013-06-30'),
    (2, '2013-06-30', '2013-07-01', '2013-12-31')
""")

GAPPED_FOLDS = _SPLIT_ASSIGNMENT_TEMPLATE.format("""
    (1, '2012-04-30', '2012-07-01', '2012-10-31'),
    (2, '2012-10-31', '2013-01-01', '2013-04-30'),
    (3, '2013-04-30', '2013-07-01', '2013-10-31')
""")

_MEDIAN_FILL = "coalesce({0}, median({0}) OVER (PARTITION BY fold, split_role)) AS {0}"
_MODE_FILL = """coalesce({0}, (
    SELECT peer.{0} FROM placed peer
    WHERE peer.fold = placed.fold AND peer.split_role = placed.split_role AND peer.{0} IS NOT NULL
    GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1
)) AS {0}"""

IMPUTED_SPLITS = f"""
WITH placed AS (FROM ({GAPPED_FOLDS}) JOIN funding_projects USING (projectid, date_posted))
SELECT fold, projectid, split_role, {_format_each(_MEDIAN_FILL, ["total_price", "students_reached"])},
    {_format_each(_MODE_FILL, _CATEGORIES)}
FROM placed
"""

FEATURE_MATRIX = f"""
SELECT fold, projectid, split_role, target,
    ([coalesce(total_price, 0), coalesce(students_reached, 0), {_format_each("{}", _FLAGS)}]
        || {_format_each("[if(v = {0}, 1, 0) FOR v IN {0}_levels]", _CATEGORIES, " || ")})::DOUBLE[]
        AS features
FROM (SELECT *, {_format_each(_LEVELS_TEMPLATE, _CATEGORIES)} FROM ({IMPUTED_SPLITS}))
JOIN (SELECT projectid, target, {_format_each("{}", _FLAGS)} FROM ({LABELLED_PROJECTS})) USING (projectid)
"""

# Brute-force k-NN: compare every test project in the last fold with every training project.
NEAREST_NEIGHBORS = f"""
WITH matrix AS MATERIALIZED (FROM ({FEATURE_MATRIX}) WHERE fold = 3)
SELECT test.projectid, test.target, train.projectid AS neighbor_id, train.target AS neighbor_target,
    sqrt(round(list_distance(test.features, train.features) ** 2, 6)) AS distance
FROM matrix test JOIN matrix train USING (fold)
WHERE test.split_role = 'test' AND train.split_role = 'train'
QUALIFY row_number() OVER (PARTITION BY test.projectid ORDER BY distance, neighbor_id) <= 10
"""

NEIGHBOR_SCORES = f"""
SELECT projectid, target, avg(neighbor_target) AS uniform_score,
    coalesce(
        avg(neighbor_target) FILTER (distance = 0),
        sum(neighbor_target / distance) / sum(1 / distance)) AS distance_score,
    max(distance) AS kth_distance
FROM ({NEAREST_NEIGHBORS}) GROUP BY ALL
"""
