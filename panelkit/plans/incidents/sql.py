"""DuckDB reference queries for the incident study, over views named after the source tables.

The queries share no code with the Spark jobs, so the two implementations can be cross-checked.
"""

INCIDENTS_WITH_COMMUNITY = """
SELECT incidents.*, year(incident_date)::INT AS incident_year,
    coalesce(community, if(community_area = '0', '76', community_area)) AS community,
    if(geo_point.coordinates[2] IS NULL, NULL, geo_point.coordinates[1]) AS longitude,
    if(geo_point.coordinates[1] IS NULL, NULL, geo_point.coordinates[2]) AS latitude
FROM incidents
LEFT JOIN community_areas ON area_numbe = if(community_area = '0', '76', community_area)
"""

_STUDY_INCIDENTS = (
    f"FROM ({INCIDENTS_WITH_COMMUNITY}) WHERE incident_year IN (2017, 2018)"
)

REPORTS = f"""
SELECT incident_id, incident_date, updated_on, community, block_address, description, district,
    location_description, primary_type, ward, longitude, latitude
FROM ({_STUDY_INCIDENTS})
"""

# Point-in-polygon by ray casting, with no grid index: test each point against all edges spanning its y.
_CONTAINING_SHAPES = f"""
WITH edges AS (
    SELECT bgid, unnest(
        [{{'ax': r[i].x, 'ay': r[i].y, 'bx': r[i + 1].x, 'by_': r[i + 1].y}}
            FOR i IN range(1, len(r))],
        recursive := true)
    FROM (
        SELECT statefp || countyfp || tractce || blkgrpce AS bgid, unnest(rings) AS r
        FROM block_group_shapes
    )
), points AS (
    SELECT DISTINCT longitude AS x, latitude AS y FROM ({INCIDENTS_WITH_COMMUNITY})
)
SELECT x AS longitude, y AS latitude, bgid
FROM points JOIN edges ON y BETWEEN least(ay, by_) AND greatest(ay, by_)
GROUP BY ALL
HAVING bool_or(
        x BETWEEN least(ax, bx) AND greatest(ax, bx)
        AND (bx - ax) * (y - ay) = (by_ - ay) * (x - ax))
    OR count(*) FILTER (
        (ay > y) <> (by_ > y) AND x < ax + (y - ay) * (bx - ax) / (by_ - ay)) % 2 = 1
"""

LOCATED_INCIDENTS = f"""
SELECT incident_id, updated_on, longitude, latitude, bgid
FROM ({INCIDENTS_WITH_COMMUNITY}) LEFT JOIN ({_CONTAINING_SHAPES}) USING (longitude, latitude)
WHERE longitude IS NOT NULL
"""

BLOCK_GROUP_DEMOGRAPHICS = """
SELECT bgid, people AS total_population,
    round_even(10000 * b02001_002e / nullif(people, 0), 0) / 100 AS white_alone,
    round_even(10000 * b02001_003e / nullif(people, 0), 0) / 100 AS black_alone,
    round_even(10000 * b02001_005e / nullif(people, 0), 0) / 100 AS asian_alone,
    round_even(10000 * b03003_003e / nullif(people, 0), 0) / 100 AS hispanic_latino,
    b19013_001e AS median_household_income, b25010_002e AS avg_household_size_owner,
    b25010_003e AS avg_household_size_renter
FROM (
    SELECT state_fips || county_fips || tract || block_group AS bgid,
        if(b01003_001e < 0, NULL, b01003_001e) AS people,
        if(COLUMNS('^b[0-9]') < 0, NULL, COLUMNS('^b[0-9]'))
    FROM block_group_census WHERE b01003_001e IS NOT NULL
)
"""

ENRICHED_INCIDENTS = f"""
SELECT * EXCLUDE (longitude, latitude)
FROM ({REPORTS}) JOIN ({_CONTAINING_SHAPES}) USING (longitude, latitude)
    JOIN ({BLOCK_GROUP_DEMOGRAPHICS}) USING (bgid)
"""

ENRICHMENT_LOSSES = f"""
WITH matches AS (
    SELECT longitude, latitude, count(residents.bgid) AS described
    FROM ({_CONTAINING_SHAPES}) LEFT JOIN ({BLOCK_GROUP_DEMOGRAPHICS}) residents USING (bgid)
    GROUP BY ALL
)
SELECT coalesce(community, '(none)') AS community,
    CASE WHEN longitude IS NULL THEN 'no_point' WHEN described IS NULL THEN 'no_shape'
        WHEN described = 0 THEN 'no_demographics' ELSE 'enriched' END AS outcome,
    count(*) AS incident_rows, coalesce(sum(described), 0)::BIGINT AS output_rows
FROM ({REPORTS}) LEFT JOIN matches USING (longitude, latitude) GROUP BY 1, 2
"""

INCIDENT_MEASURES = f"""
SELECT primary_type, description, community, year(incident_date)::INT AS incident_year, measure,
    amount
FROM ({ENRICHED_INCIDENTS}) UNPIVOT INCLUDE NULLS (amount FOR measure IN (
    total_population, white_alone, black_alone, asian_alone, hispanic_latino,
    median_household_income, avg_household_size_owner, avg_household_size_renter))
"""

OFFENSE_MEDIANS = f"""
SELECT selection, incident_year, measure, median(amount) AS median_value
FROM (
    SELECT *, unnest([
        if(contains(description, 'BATTERY'), 'BATTERY', NULL),
        if(contains(description, 'HOMICIDE'), 'HOMICIDE', NULL),
        if(primary_type IN ('SEX OFFENSE', 'DECEPTIVE PRACTICE'), primary_type, NULL)
    ]) AS selection
    FROM ({INCIDENT_MEASURES})
) WHERE selection IS NOT NULL GROUP BY ALL
"""

OFFENSE_MIX = f"""
SELECT bgid, primary_type, count(*) AS incident_rows,
    round_even(10000 * count(*) / sum(count(*)) OVER (PARTITION BY bgid), 0) / 100 AS share_percent,
    row_number() OVER (PARTITION BY bgid ORDER BY count(*) DESC, primary_type)::INT AS type_rank
FROM ({ENRICHED_INCIDENTS}) WHERE primary_type IS NOT NULL GROUP BY 1, 2
"""

TOP_DESCRIPTIONS_BY_YEAR = f"""
SELECT incident_year,
    row_number() OVER (PARTITION BY incident_year ORDER BY count(*) DESC, description)::INT
        AS top_rank,
    description, count(*) AS incident_rows
FROM ({_STUDY_INCIDENTS}) WHERE description IS NOT NULL
GROUP BY incident_year, description QUALIFY top_rank <= 15
"""

TOP_DESCRIPTIONS_BY_AREA = f"""
SELECT community, incident_year,
    row_number() OVER (
        PARTITION BY community, incident_year ORDER BY count(*) DESC, description)::INT AS top_rank,
    description, count(*) AS incident_rows
FROM ({_STUDY_INCIDENTS}) WHERE description IS NOT NULL AND community IS NOT NULL
GROUP BY community, incident_year, description QUALIFY top_rank <= 5
"""

TOP_AREAS = f"""
SELECT incident_year,
    row_number() OVER (PARTITION BY incident_year ORDER BY count(description) DESC, community)::INT
        AS top_rank,
    community, count(description) AS incident_rows
FROM ({_STUDY_INCIDENTS}) WHERE community IS NOT NULL
GROUP BY incident_year, community QUALIFY top_rank <= 40
"""

AREA_YEARLY_CHANGE = f"""
WITH counts AS (
    SELECT community, incident_year, count(description) AS n
    FROM ({_STUDY_INCIDENTS}) WHERE community IS NOT NULL GROUP BY ALL
), changes AS (
    SELECT community, max(n) FILTER (incident_year = 2017) AS count_2017,
        max(n) FILTER (incident_year = 2018) AS count_2018, count_2018 - count_2017 AS diff,
        100 * diff / nullif(count_2017, 0) AS pct_change
    FROM counts GROUP BY community
)
SELECT *, median(diff) OVER () AS median_diff, median(pct_change) OVER () AS median_pct_change
FROM changes
"""

SAME_WINDOW_CHANGE = f"""
WITH so_far AS (
    FROM ({_STUDY_INCIDENTS}) WHERE incident_date <= make_timestamp(incident_year, 7, 26, 0, 0, 0)
), counts AS (
    SELECT 'july' AS comparison, primary_type, count(*) FILTER (incident_year = 2017) AS count_2017,
        count(*) FILTER (incident_year = 2018) AS count_2018
    FROM so_far WHERE month(incident_date) = 7 AND primary_type IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT 'july_aggravated', 'BATTERY', count(*) FILTER (incident_year = 2017),
        count(*) FILTER (incident_year = 2018)
    FROM so_far
    WHERE month(incident_date) = 7 AND primary_type = 'BATTERY' AND contains(description, 'AGG')
    UNION ALL
    SELECT 'year_to_date', 'ALL', count(description) FILTER (incident_year = 2017),
        count(description) FILTER (incident_year = 2018)
    FROM so_far
)
SELECT *,
    round_even(10000 * (count_2018 - count_2017) / nullif(count_2017, 0), 0) / 100 AS pct_change
FROM counts
"""

WEEK_ENDING_MONDAY = "incident_date::DATE + ((8 - isodow(incident_date)) % 7)::INT"

WEEKLY_COUNTS = f"""
WITH counts AS (
    SELECT {WEEK_ENDING_MONDAY} AS week_ending, count(description) AS n FROM incidents
    WHERE incident_date > TIMESTAMP '2017-02-01' AND incident_date < TIMESTAMP '2019-01-01'
    GROUP BY 1
), calendar AS (
    SELECT unnest(generate_series(min(week_ending), max(week_ending), INTERVAL 7 DAYS))::DATE
        AS week_ending
    FROM counts
)
SELECT week_ending, coalesce(n, 0) AS incident_rows
FROM calendar LEFT JOIN counts USING (week_ending)
"""

AREA_SHARE_GAP = f"""
SELECT primary_type, count(*) AS total_rows,
    count(*) FILTER (community_area IN ('26', '27')) AS rows_a,
    count(*) FILTER (community_area = '3') AS rows_b,
    100 * rows_a / total_rows AS share_a, 100 * rows_b / total_rows AS share_b,
    round_even(10000 * (rows_a - rows_b) / total_rows, 0) / 100 AS gap_points
FROM ({_STUDY_INCIDENTS})
WHERE primary_type IS NOT NULL AND description IS NOT NULL AND community_area IS NOT NULL
GROUP BY primary_type
"""

AREA_POSTERIOR = f"""
SELECT *, likelihood * prior / evidence AS posterior FROM (
    SELECT primary_type, community, count(*) AS incident_rows,
        sum(count(*)) OVER (PARTITION BY community) / sum(count(*)) OVER () AS prior,
        count(*) / sum(count(*)) OVER (PARTITION BY community) AS likelihood,
        sum(count(*)) OVER (PARTITION BY primary_type) / sum(count(*)) OVER () AS evidence
    FROM ({_STUDY_INCIDENTS}) WHERE primary_type IS NOT NULL AND community IS NOT NULL GROUP BY 1, 2
)
"""
