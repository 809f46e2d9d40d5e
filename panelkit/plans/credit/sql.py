"""DuckDB reference queries for the credit study, run on views named after the source tables.

The queries share no code with the Spark jobs, so the two implementations validate each other.
"""

_FEATURES = (
    "revolving_utilization age times_30_59_days_late times_60_89_days_late times_90_days_late "
    "debt_ratio monthly_income number_of_dependents"
).split()

UNPIVOTED_VALUES = f"""
SELECT person_id, serious_dlqin2yrs AS label,
    unnest({["serious_dlqin2yrs", *_FEATURES]}) AS column_name,
    unnest([serious_dlqin2yrs, {", ".join(_FEATURES)}]) AS x
FROM credit_records
"""

COLUMN_SUMMARIES = f"""
SELECT column_name, count(x) AS n, avg(x) AS mean_value, stddev_samp(x) AS std_value,
    min(x) AS min_value, quantile_cont(x, 0.25) AS q1, median(x) AS median_value,
    quantile_cont(x, 0.75) AS q3, max(x) AS max_value
FROM ({UNPIVOTED_VALUES}) GROUP BY ALL
"""

CORRELATIONS = f"""
WITH cells AS ({UNPIVOTED_VALUES})
SELECT a.column_name AS column_a, b.column_name AS column_b, count(a.x + b.x) AS n,
    coalesce(nullif(corr(a.x, b.x), 'NaN'), 0) AS r
FROM cells a JOIN cells b USING (person_id) GROUP BY ALL
"""

HISTOGRAMS = f"""
WITH cells AS (FROM ({UNPIVOTED_VALUES}) WHERE x IS NOT NULL), spans AS (
    SELECT column_name, min(x) - if(min(x) = max(x), 0.5, 0) AS lo,
        max(x) + if(min(x) = max(x), 0.5, 0) AS hi
    FROM cells GROUP BY 1
), counts AS (
    SELECT column_name, least(floor(10 * (x - lo) / (hi - lo)), 9)::INT AS bin, count(*) AS n
    FROM cells JOIN spans USING (column_name) GROUP BY ALL
)
SELECT column_name, bin, lo + bin * (hi - lo) / 10 AS bin_low,
    lo + (bin + 1) * (hi - lo) / 10 AS bin_high, coalesce(n, 0) AS row_count
FROM (SELECT *, unnest(range(10))::INT AS bin FROM spans) LEFT JOIN counts USING (column_name, bin)
"""

BOX_STATS = f"""
SELECT column_name, q1, median_value, q3,
    least(min(x) FILTER (x >= q1 - 1.5 * (q3 - q1)), q1) AS whisker_low,
    greatest(max(x) FILTER (x <= q3 + 1.5 * (q3 - q1)), q3) AS whisker_high,
    count(*) FILTER (x < q1 - 1.5 * (q3 - q1)) AS low_outliers,
    count(*) FILTER (x > q3 + 1.5 * (q3 - q1)) AS high_outliers
FROM ({UNPIVOTED_VALUES}) JOIN ({COLUMN_SUMMARIES}) USING (column_name) GROUP BY 1, 2, 3, 4
"""

MEDIAN_FILLED = f"""
SELECT person_id, serious_dlqin2yrs,
    {", ".join(f"coalesce({f}, median({f}::DOUBLE) OVER ()) AS {f}" for f in _FEATURES)}, zipcode
FROM credit_records
"""

INCOME_BINS = """
WITH sorted AS (
    SELECT list(monthly_income ORDER BY monthly_income) AS x, count(*) - 1 AS span
    FROM credit_records WHERE monthly_income IS NOT NULL
), edged AS (
    SELECT person_id, monthly_income, (
        SELECT [
            x[1 + k * span // 5]
                + (x[1 + (k * span + 4) // 5] - x[1 + k * span // 5]) * (k * span % 5 / 5)
            FOR k IN range(6)
        ] FROM sorted) AS edges
    FROM credit_records
)
SELECT person_id, monthly_income,
    if(monthly_income IS NULL, NULL, len([e FOR e IN edges[2:5] IF e < monthly_income]))::INT
        AS bin,
    edges[bin + 1] AS bin_low, edges[bin + 2] AS bin_high
FROM edged
"""

ZIPCODE_INDICATORS = """
SELECT person_id, zipcode, [if(z = zipcode, 1, 0) FOR z IN levels] AS indicators
FROM (
    SELECT *, (
        SELECT coalesce(list(DISTINCT zipcode ORDER BY zipcode), [])
        FROM credit_records WHERE zipcode IS NOT NULL) AS levels
    FROM credit_records
)
"""

LATE_RULE_CONFUSION = """
SELECT count(*) FILTER (called AND label = 1) AS tp, count(*) FILTER (called AND label = 0) AS fp,
    count(*) FILTER (NOT called AND label = 1) AS fn,
    count(*) FILTER (NOT called AND label = 0) AS tn,
    coalesce((tp + tn) / nullif(count(*), 0), 0) AS accuracy,
    coalesce(tp / nullif(tp + fp, 0), 0) AS "precision",
    coalesce(tp / nullif(tp + fn, 0), 0) AS recall
FROM (
    SELECT coalesce(times_90_days_late > 0, false) AS called, serious_dlqin2yrs AS label
    FROM credit_records
)
"""

_SCORED = """
SELECT person_id, revolving_utilization AS score, serious_dlqin2yrs AS label
FROM credit_records WHERE revolving_utilization IS NOT NULL
"""

THRESHOLD_METRICS = f"""
SELECT threshold, count(*) FILTER (score > threshold AND label = 1) AS tp,
    count(*) FILTER (score > threshold AND label = 0) AS fp,
    count(*) FILTER (score <= threshold AND label = 1) AS fn,
    count(*) FILTER (score <= threshold AND label = 0) AS tn,
    (tp + tn) / count(*) AS accuracy, coalesce(tp / nullif(tp + fp, 0), 0) AS "precision",
    coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
    coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1_score,
    (tp / nullif(tp + fn, 0) + tn / nullif(tn + fp, 0)) / 2 AS balanced_accuracy
FROM (
    SELECT *, unnest([0.01, 0.02, 0.05, 0.1, 0.2, 0.3, 0.5]::DOUBLE[]) AS threshold FROM ({_SCORED})
) GROUP BY threshold
"""

TOP_PERCENT_FLAGS = f"""
SELECT person_id, score, row_number() OVER (ORDER BY score DESC, person_id) AS score_rank,
    (score_rank <= floor(count(*) OVER () * (5 / 100)))::INT AS flagged
FROM ({_SCORED})
"""

METRICS_AT_K = f"""
WITH ranked AS (
    SELECT label, count(*) OVER () AS n, sum(label) OVER () AS positives,
        [row_number() OVER (ORDER BY score DESC, person_id),
            row_number() OVER (ORDER BY score DESC, label DESC)] AS places
    FROM ({_SCORED})
), ruled AS (
    SELECT *, unnest(['key', 'optimistic']) AS tie_rule, unnest(places) AS place FROM ranked
), counted AS (
    SELECT k_percent, tie_rule, floor(n * (k_percent / 100))::BIGINT AS flagged, positives,
        count(*) FILTER (label = 1 AND place <= floor(n * (k_percent / 100))) AS tp
    FROM (SELECT *, unnest([1, 2, 5, 10, 20, 30, 50]) AS k_percent FROM ruled) GROUP BY 1, 2, 3, 4
)
SELECT k_percent, tie_rule, flagged, tp, coalesce(tp / nullif(flagged, 0), 0) AS "precision",
    coalesce(tp / nullif(positives, 0), 0) AS recall,
    if(tp = 0, NULL, 2 * "precision" * recall / ("precision" + recall)) AS f1_score
FROM counted
"""

_CUMULATIVE_COUNTS = f"""
SELECT row_number() OVER down AS point_no, score AS threshold,
    sum(sum(label)) OVER down::BIGINT AS tp, sum(sum(1 - label)) OVER down::BIGINT AS fp
FROM ({_SCORED}) GROUP BY score WINDOW down AS (ORDER BY score DESC)
"""

ROC_CURVE = f"""
SELECT *, tp / nullif(max(tp) OVER (), 0) AS tpr, fp / nullif(max(fp) OVER (), 0) AS fpr
FROM (FROM ({_CUMULATIVE_COUNTS}) UNION ALL SELECT 0, NULL, 0, 0)
"""

PRECISION_RECALL_BY_POPULATION = f"""
SELECT threshold, tp + fp AS rows_above, tp, tp / (tp + fp) AS "precision",
    tp / max(tp) OVER () AS recall, (tp + fp) / max(tp + fp) OVER () AS population_share
FROM ({_CUMULATIVE_COUNTS}) QUALIFY threshold >= (SELECT min(score) FROM ({_SCORED}) WHERE label = 1)
"""

# Compute AUC with the rank-sum (Mann-Whitney U) formula; tied scores get their average rank.
FEATURE_AUCS = f"""
WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY column_name ORDER BY x NULLS LAST)
        + (count(*) OVER (PARTITION BY column_name, x) - 1) / 2 AS midrank
    FROM ({UNPIVOTED_VALUES}) WHERE column_name <> 'serious_dlqin2yrs'
)
SELECT column_name AS score_name, count(x) FILTER (label = 1) AS positives,
    count(x) FILTER (label = 0) AS negatives,
    (sum(midrank) FILTER (label = 1 AND x IS NOT NULL) - positives * (positives + 1) / 2)
        / nullif(positives * negatives, 0) AS auc
FROM ranked GROUP BY 1
"""
