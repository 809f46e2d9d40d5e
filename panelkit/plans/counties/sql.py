"""DuckDB reference queries for the county study, over views named after the source tables.

The queries share no code with the Spark jobs, so the two implementations can be cross-checked.
"""

_YEARS = (2008, 2012, 2016)
_VINTAGE_FOR_ELECTION = {2008: 2010, 2012: 2012, 2016: 2016}
_PERIODS = ("08_12", "12_16", "08_16")
_RACES = "white_alone black_alone native_alone asian_alone pacific_alone other_alone two_or_more"
_CENSUS_MEASURES = (
    f"median_age {_RACES} hispanic median_income male female total_popn".split()
)
_COUNTS = (
    "registered_voters absentee_sent absentee_counted polling_locations poll_workers "
    "provisional_sent provisional_counted num_voters"
).split()
_RATIOS = (
    "absentee_percent provisional_percent provisional_voters voters_polling_locs workers_locs"
).split()
_PARTIES = ["democrat", "independent", "republican"]
_CHANGE_PREFIXES = {
    "polling_locations": "polling_loc",
    "poll_workers": "poll_worker",
    "num_voters": "num_voter",
}


def _render_each(template: str, values, separator: str = ", ") -> str:
    """Format ``template`` with each value or tuple of values, and join the results."""
    arg_tuples = (value if isinstance(value, tuple) else (value,) for value in values)
    return separator.join(template.format(*args) for args in arg_tuples)


def _pivot_sql(measures, pivot_col: str, pivot_values) -> str:
    pairs = [(measure, value) for value in pivot_values for measure in measures]
    return _render_each("max({0}) FILTER (" + pivot_col + " = {1}) AS {0}_{1}", pairs)


DEMOGRAPHICS = f"""
WITH totalled AS (
    SELECT *, state_fips || county_fips AS fips,
        {_render_each("coalesce(b02001_00{}e, 0)", range(2, 9), " + ")} AS people,
        coalesce(b01001_002e, 0) + coalesce(b01001_026e, 0) AS sexes
    FROM county_census WHERE vintage IN (2010, 2012, 2016)
)
SELECT fips, vintage, state_fips,
    max(geo_name) FILTER (vintage = 2010) OVER (PARTITION BY fips) AS geo_name,
    b01002_001e AS median_age,
    {_render_each("100 * b02001_00{}e / nullif(people, 0) AS {}", enumerate(_RACES.split(), 2))},
    100 * b01001i_001e / nullif(people, 0) AS hispanic, b19013_001e AS median_income,
    100 * b01001_002e / nullif(sexes, 0) AS male, 100 * b01001_026e / nullif(sexes, 0) AS female,
    people AS total_popn
FROM totalled QUALIFY count(*) OVER (PARTITION BY fips) = 3
"""

DEMOGRAPHIC_BREAKS = f"""
WITH long AS (
    FROM (SELECT vintage, {_render_each("{}", _CENSUS_MEASURES)} FROM ({DEMOGRAPHICS}))
    UNPIVOT INCLUDE NULLS (amount FOR measure IN ({_render_each("{}", _CENSUS_MEASURES)}))
), edges AS (
    SELECT vintage, measure, quantile_cont(amount, [0, 0.2, 0.4, 0.6, 0.8, 1]) AS edge
    FROM long GROUP BY ALL
)
SELECT vintage, measure, (20 * i)::INT AS pct, edge[i + 1] AS break_value
FROM (SELECT *, unnest(range(6)) AS i FROM edges)
"""

AGE_BAND_SHARES = f"""
WITH bands AS (
    SELECT state_fips || county_fips AS fips, vintage, unnest(range(23))::INT AS band_no,
        unnest([{_render_each("b01001_{:03d}e + b01001_{:03d}e", zip(range(3, 26), range(27, 50)))}])
            AS people
    FROM county_census
)
SELECT *, coalesce(sum(people) OVER county, 0) AS county_total,
    100 * people / nullif(sum(people) OVER county, 0) AS share_percent
FROM bands WINDOW county AS (PARTITION BY fips, vintage)
"""

INCOME_BAND_SHARES = f"""
WITH bands AS (
    SELECT state_fips || county_fips AS fips, vintage,
        unnest([
            'under10k', '10k_14999', '15k_19999', '20k_24999', '25k_29999', '30k_34999',
            '35k_39999', '40k_44999', '45k_49999', '50k_59999', '60k_74999', '75k_99999',
            '100k_124999', '125k_149999', '150k_199999', '200kover'
        ]) AS band,
        unnest([{_render_each("b19001_{:03d}e", range(2, 18))}]) AS households
    FROM county_census
)
SELECT *, coalesce(sum(households) OVER county, 0) AS county_total,
    100 * households / nullif(sum(households) OVER county, 0) AS share_percent
FROM bands WINDOW county AS (PARTITION BY fips, vintage)
"""

VINTAGE_CHANGES = """
WITH long AS (
    SELECT state_fips || county_fips AS fips, vintage,
        unnest(['median_age', 'median_income', 'hispanic']) AS measure,
        unnest([b01002_001e, b19013_001e, b01001i_001e]) AS measure_value
    FROM county_census
), filled AS (
    SELECT *, last_value(measure_value IGNORE NULLS)
        OVER (PARTITION BY fips, measure ORDER BY vintage) AS known
    FROM long
)
SELECT fips, vintage, measure, measure_value,
    measure_value - lag(measure_value) OVER series AS diff,
    known / nullif(lag(known) OVER series, 0) - 1 AS pct_change
FROM filled WINDOW series AS (PARTITION BY fips, measure ORDER BY vintage)
"""

BLOCK_GROUPS_WITH_COUNTIES = """
SELECT state_fips, county_fips, tract, block_group, vintage,
    b.b19013_001e AS block_income, c.b19013_001e AS county_income
FROM block_group_census b JOIN county_census c USING (state_fips, county_fips)
"""

VOTE_SHARES = r"""
SELECT lpad(split_part(fips, '.', 1), 8, '0') AS fips, county_name, election_year,
    coalesce(party, 'independent') AS party,
    sum(candidatevotes) AS candidatevotes, sum(totalvotes) AS totalvotes,
    sum(if(totalvotes = 0, 0, candidatevotes / totalvotes)) AS vote_share
FROM county_returns
WHERE election_year IN (2008, 2012, 2016)
    AND county_name NOT IN ('Statewide writein', 'Maine UOCAVA', 'District 99', 'Federal Precinct')
    AND regexp_full_match(fips, '[0-9]{1,8}(\.0)?')
    AND state_abbr IS NOT NULL AND candidate IS NOT NULL
    AND candidatevotes IS NOT NULL AND totalvotes IS NOT NULL
GROUP BY 1, 2, 3, 4
"""

WINNERS = f"""
SELECT fips, election_year, party, vote_share FROM ({VOTE_SHARES})
QUALIFY 1 = row_number() OVER (
    PARTITION BY fips, election_year ORDER BY round(vote_share, 12) DESC, county_name, party
)
"""

SHARE_BREAKDOWN = f"""
SELECT election_year, fips, county_name,
    {_render_each("max(vote_share) FILTER (party = '{0}') AS {0}", _PARTIES)}
FROM ({VOTE_SHARES}) GROUP BY ALL
"""

STATE_REGIONS = r"""
SELECT seq, state_fips, geo_name,
    (SELECT arg_max(regexp_extract(h.geo_name, '(?s)(.*)\sRegion', 1), h.seq) FROM region_codes h
        WHERE h.seq <= line.seq AND regexp_matches(h.geo_name, '\sRegion')) AS clean_region,
    (SELECT arg_max(regexp_extract(h.geo_name, '(?s)(.*)\sDivision', 1), h.seq) FROM region_codes h
        WHERE h.seq <= line.seq AND regexp_matches(h.geo_name, '\sDivision')) AS clean_division
FROM region_codes line WHERE state_fips <> '00'
"""

_SURVEY_CELLS = rf"""
SELECT *, if(
    regexp_full_match(trim(cell, ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'),
    try_cast(trim(cell, ' ') AS DOUBLE), NULL) AS amount
FROM (
    SELECT source_file, fips_code, jurisdiction, state_abbr,
        try_cast(source_file[:4] AS INT) AS election_year,
        unnest({_COUNTS}) AS measure,
        unnest(['A', 'C', 'C', 'D', 'D', 'E', 'E', 'F']) AS section,
        unnest(CASE source_file[:4]
            WHEN '2008' THEN [a1, c1a, c1b, d2a, d3, e1, e2a, f1a]
            WHEN '2012' THEN [qa1a, qc1a, qc1b, qd2a, qd3a, qe1a, qe1b, qf1a]
            ELSE [a1a, c1a, c1b, d2a, d3a, e1a, e1b, f1a] END) AS cell
    FROM survey_responses WHERE regexp_full_match(source_file, '20(08|12)_[ACDEF]|2016_Z')
) WHERE source_file[6] IN (section, 'Z')
"""

_COUNTY_CELLS = rf"""
SELECT *, left(if(length(fips_code) = 12, '0' || fips_code, fips_code), 8) AS fips
FROM ({_SURVEY_CELLS})
WHERE NOT regexp_full_match(fips_code, '[\s\v]*') AND state_abbr IS DISTINCT FROM 'WI'
    AND (state_abbr IS DISTINCT FROM 'VA' OR contains(jurisdiction, 'COUNTY'))
"""

STATE_DENSITIES = f"""
WITH counties AS (
    SELECT fips, election_year AS held,
        sum(amount) FILTER (measure = 'num_voters') AS voters,
        sum(amount) FILTER (measure = 'polling_locations') AS locations
    FROM ({_COUNTY_CELLS}) GROUP BY ALL HAVING voters > 0 AND locations > 0
)
SELECT fips[:2] AS state_fips,
    {_render_each("nullif(count(*) FILTER (held = {0}), 0) AS counties_{0}", _YEARS)},
    {_render_each("avg(voters / locations) FILTER (held = {0}) AS mean_density_{0}", _YEARS)},
    {_render_each("ln(mean_density_{0}) AS log_density_{0}", _YEARS)}
FROM counties GROUP BY 1
"""

SURVEY_TOTALS = f"""
WITH kept AS ({_COUNTY_CELLS})
SELECT fips, election_year,
    {_render_each("greatest(coalesce(sum(amount) FILTER (measure = '{0}'), 0), 0) AS {0}", _COUNTS)}
FROM kept WHERE fips IN (SELECT fips FROM kept GROUP BY 1 HAVING count(DISTINCT source_file) = 11)
GROUP BY ALL
"""

SURVEY_CHANGES = f"""
WITH long AS (
    FROM (SELECT fips, election_year, {_render_each("{}", _CHANGE_PREFIXES)} FROM ({SURVEY_TOTALS}))
    UNPIVOT (amount FOR measure IN ({_render_each("{}", _CHANGE_PREFIXES)}))
), pairs AS (
    SELECT fips, measure, a.amount AS base,
        right(a.election_year::TEXT, 2) || '_' || right(b.election_year::TEXT, 2) AS period,
        if(a.amount > 0 AND b.amount > 0, b.amount - a.amount, 0) AS diff
    FROM long a JOIN long b USING (fips, measure) WHERE a.election_year < b.election_year
)
SELECT fips, measure, period, diff,
    least(if(base > 0, 100 * diff / base, 0), if(measure = 'polling_locations', 150, NULL))
        AS pct_change
FROM pairs
"""

SURVEY_RATIOS = f"""
SELECT fips, election_year,
    coalesce(100 * absentee_counted / nullif(absentee_sent, 0), 0) AS absentee_percent,
    coalesce(100 * provisional_counted / nullif(provisional_sent, 0), 0) AS provisional_percent,
    coalesce(100 * provisional_sent / nullif(num_voters, 0), 0) AS provisional_voters,
    coalesce(num_voters / nullif(polling_locations, 0), 0) AS voters_polling_locs,
    coalesce(poll_workers / nullif(polling_locations, 0), 0) AS workers_locs
FROM ({SURVEY_TOTALS})
"""

SURVEY_CELL_AUDIT = rf"""
SELECT election_year, coalesce(state_abbr, '(none)') AS state_abbr, measure,
    count(*) AS line_count, count(*) - count(cell) AS null_cells,
    count(*) FILTER (regexp_full_match(cell, '[\s\v]*')) AS blank_cells,
    count(cell) - count(amount) - blank_cells AS text_cells,
    count(*) FILTER (amount < 0) AS negative_cells, count(*) FILTER (amount >= 0) AS valid_cells
FROM ({_SURVEY_CELLS}) GROUP BY 1, 2, 3
"""

FILLED_STATES = """
SELECT line.line_id, line.source_file, known.state_abbr AS state_filled,
    known.line_id AS from_line_id
FROM survey_responses line
ASOF LEFT JOIN (FROM survey_responses WHERE state_abbr IS NOT NULL) known
    ON line.source_file = known.source_file AND line.line_id >= known.line_id
"""

COUNTY_POLYGONS = """
WITH parsed AS MATERIALIZED (
    SELECT feature_id, if(json_valid(feature_json), feature_json, '{}')::JSON AS feature
    FROM county_shapes
), features AS (
    SELECT feature_id, feature->>'id' AS id, feature->>'$.properties.name' AS county_name,
        CASE feature->>'$.geometry.type'
            WHEN 'Polygon' THEN [try_cast(feature->'$.geometry.coordinates' AS DOUBLE[][][])]
            WHEN 'MultiPolygon' THEN try_cast(feature->'$.geometry.coordinates' AS DOUBLE[][][][])
        END AS polygons
    FROM parsed
), polygons AS (
    SELECT feature_id, unnest(range(len(polygons)))::INT AS polygon_no, lpad(id, 8, '0') AS fips,
        county_name, unnest(polygons) AS polygon
    FROM features
    WHERE regexp_full_match(id, '[0-9]{1,8}')
        AND list_min([coalesce(len(rings), 0) FOR rings IN polygons]) > 0
        AND list_min([coalesce(len(ring), 0) FOR ring IN flatten(polygons)]) > 0
        AND list_bool_and([
            coalesce(len(p) = 2 AND list_count(p) = 2, false) FOR p IN flatten(flatten(polygons))
        ])
)
SELECT * EXCLUDE (polygon), [[{'x': p[1], 'y': p[2]} FOR p IN ring] FOR ring IN polygon] AS rings,
    list_min([p[1] FOR p IN flatten(polygon)]) AS min_x,
    list_min([p[2] FOR p IN flatten(polygon)]) AS min_y,
    list_max([p[1] FOR p IN flatten(polygon)]) AS max_x,
    list_max([p[2] FOR p IN flatten(polygon)]) AS max_y
FROM polygons
"""

_CHANGE_CELLS = [
    (kind, measure, period, f"{prefix}_{kind}_{period}")
    for measure, prefix in _CHANGE_PREFIXES.items()
    for period in _PERIODS
    for kind in ("diff", "pct_change")
]
_SURVEY_COLUMNS = [
    *(f"{measure}_{year}" for year in _YEARS for measure in _COUNTS + _RATIOS),
    *(name for *_, name in _CHANGE_CELLS),
]

COUNTY_MASTER = f"""
WITH parties AS (
    SELECT fips, {_pivot_sql(["party"], "election_year", _YEARS)} FROM ({WINNERS}) GROUP BY fips
), administration AS (
    SELECT fips, {_pivot_sql(_COUNTS + _RATIOS, "election_year", _YEARS)}
    FROM ({SURVEY_TOTALS}) JOIN ({SURVEY_RATIOS}) USING (fips, election_year) GROUP BY fips
), changes AS (
    SELECT fips, {_render_each("max({}) FILTER (measure = '{}' AND period = '{}') AS {}", _CHANGE_CELLS)}
    FROM ({SURVEY_CHANGES}) GROUP BY fips
), residents AS (
    SELECT fips, state_fips, geo_name, {_pivot_sql(_CENSUS_MEASURES, "vintage", _VINTAGE_FOR_ELECTION.values())}
    FROM ({DEMOGRAPHICS}) GROUP BY ALL
), places AS (
    SELECT DISTINCT ON (state_fips) state_fips, clean_region, clean_division
    FROM ({STATE_REGIONS}) ORDER BY seq
), votes AS (
    SELECT fips, {_pivot_sql(_PARTIES, "election_year", _YEARS)}
    FROM (
        SELECT fips, election_year, {_render_each("100 * sum({0}) AS {0}", _PARTIES)}
        FROM ({SHARE_BREAKDOWN}) GROUP BY ALL
    ) GROUP BY fips HAVING count(*) = 3
)
SELECT parties.*,
    {_render_each("if(party_{0} = 'republican', 1, 0) AS voted_republican_{0}", _YEARS)},
    {_render_each("coalesce({0}, 0) AS {0}", _SURVEY_COLUMNS)},
    residents.* EXCLUDE (fips), clean_region, clean_division, votes.* EXCLUDE (fips)
FROM parties LEFT JOIN administration USING (fips) LEFT JOIN changes USING (fips)
    LEFT JOIN residents USING (fips) LEFT JOIN places USING (state_fips)
    LEFT JOIN votes USING (fips)
"""

REPORTING_COUNTIES = f"""
FROM ({COUNTY_MASTER}) WHERE {_render_each("polling_loc_pct_change_{} <> 0", _PERIODS, " AND ")}
"""

COUNTY_COVERAGE = f"""
WITH mentions(fips, origin, detail) AS (
    SELECT fips_code, 'list', '' FROM county_list
    UNION SELECT fips, 'shape', '' FROM ({COUNTY_POLYGONS})
    UNION SELECT fips, 'returns', election_year::TEXT FROM ({VOTE_SHARES})
    UNION SELECT state_fips || county_fips, 'census', vintage::TEXT FROM county_census
        WHERE vintage IN (2010, 2012, 2016)
    UNION SELECT fips, 'survey', source_file FROM ({_COUNTY_CELLS})
), known AS (
    SELECT fips, bool_or(origin = 'list') AS in_list, bool_or(origin = 'shape') AS has_shape,
        count_if(origin = 'returns')::INT AS elections,
        count_if(origin = 'census')::INT AS vintages,
        count_if(origin = 'survey')::INT AS survey_files
    FROM mentions GROUP BY fips
)
SELECT known.*, CASE
    WHEN elections = 0 THEN 'no_returns'
    WHEN survey_files < 11 THEN 'survey_incomplete'
    WHEN fips IN (
        SELECT fips FROM ({SURVEY_CHANGES}) WHERE measure = 'polling_locations' AND pct_change = 0
    ) THEN 'no_change'
    WHEN vintages < 3 THEN 'census_incomplete'
    WHEN clean_region IS NULL THEN 'no_region'
    WHEN elections < 3 THEN 'returns_incomplete'
    WHEN black_alone_2016 + hispanic_2016 + median_income_2016 + republican_2012 IS NULL
        THEN 'null_predictor'
    ELSE 'modelled' END AS outcome
FROM known LEFT JOIN ({COUNTY_MASTER}) USING (fips)
"""

_PANEL_MEASURES = _COUNTS + _RATIOS + _CENSUS_MEASURES + _PARTIES
_TRACKED_MEASURES = [
    m for m in _PANEL_MEASURES if m not in (*_RATIOS[:2], "male", "female")
]


def _election_sql(year: int) -> str:
    measure_years = [
        (m, _VINTAGE_FOR_ELECTION[year] if m in _CENSUS_MEASURES else year)
        for m in _PANEL_MEASURES
    ]
    return f"""
    SELECT fips_code AS fips, {year} AS election_year, clean_region, party_{year} AS party,
        {_render_each("coalesce({0}_{1}, 0) AS {0}", [("voted_republican", year), *measure_years])}
    FROM county_list LEFT JOIN master ON fips_code = fips
    """


COUNTY_PANEL = f"""
WITH master AS MATERIALIZED ({COUNTY_MASTER})
SELECT fips, election_year, clean_region, party, voted_republican,
    {_render_each("nullif({0}, -1) AS {0}", _PANEL_MEASURES)},
    {_render_each("nullif({0} / nullif(lag({0}) OVER county, 0) - 1, -1) AS {0}_pct_change", _TRACKED_MEASURES)},
    polling_locations - lag(polling_locations) OVER county AS polling_locations_diff
FROM ({" UNION ALL ".join(map(_election_sql, _YEARS))})
WINDOW county AS (PARTITION BY fips ORDER BY election_year)
"""

_BY_GEOGRAPHY = f"""
FROM (
    SELECT * EXCLUDE (geo_name), unnest(['region', 'division']) AS geo_level,
        unnest([clean_region, clean_division]) AS geo_name
    FROM ({COUNTY_MASTER})
) WHERE geo_name IS NOT NULL
"""

DENSITY_TREND = f"""
SELECT geo_level, geo_name, election_year, count(*) AS counties, avg(density) AS mean_density,
    ln(if(mean_density > 0, mean_density, NULL)) AS log_density
FROM (
    SELECT geo_level, geo_name, unnest([2008, 2012, 2016]) AS election_year,
        unnest([{_render_each("voters_polling_locs_{}", _YEARS)}]) AS density
    FROM ({_BY_GEOGRAPHY})
) GROUP BY 1, 2, 3
"""

LOCATION_CHANGE = f"""
SELECT geo_level, geo_name, unnest(['08_12', '12_16']) AS period,
    unnest([sum(polling_loc_diff_08_12), sum(polling_loc_diff_12_16)]) AS location_change
FROM ({_BY_GEOGRAPHY}) GROUP BY 1, 2
"""

_CORRELATION_COLUMNS = [
    "polling_loc_pct_change_08_12",
    "poll_worker_pct_change_08_12",
    *(
        f"{m}_2008"
        for m in ("polling_locations", "poll_workers", *_RATIOS, "republican")
    ),
    *(f"{m}_2010" for m in (*_RACES.split(), "hispanic", "median_income")),
]

COUNTY_CORRELATIONS = f"""
WITH cells AS MATERIALIZED (
    SELECT fips, unnest({_CORRELATION_COLUMNS}) AS name, unnest([{_render_each("{}", _CORRELATION_COLUMNS)}]) AS x
    FROM ({REPORTING_COUNTIES})
)
SELECT a.name AS column_a, b.name AS column_b, count(a.x + b.x) AS n,
    coalesce(nullif(corr(a.x, b.x), 'NaN'), 0) AS r
FROM cells a JOIN cells b USING (fips) GROUP BY ALL
"""

_FIXED_LAYERS = [
    ("hispanic_2016", [0, 20, 40, 60, 80, 100]),
    ("median_income_2016", [0, 20000, 40000, 60000, 80000, 100000]),
    *((f"democrat_{year}", [0, 20, 40, 60, 80, 100]) for year in _YEARS),
    *(
        (f"polling_loc_pct_change_{period}", [-100, -50, 0, 50, 100, 151])
        for period in _PERIODS
    ),
    *(
        (f"voters_polling_locs_{year}", [0, 100, 250, 500, 1000, 2000])
        for year in _YEARS
    ),
    *((f"workers_locs_{year}", [0, 2, 4, 6, 8, 10]) for year in _YEARS),
    *((f"provisional_percent_{year}", [0, 20, 40, 60, 80, 100]) for year in _YEARS),
    *((f"provisional_voters_{year}", [0, 0.2, 0.4, 0.6, 0.8, 5]) for year in _YEARS),
]
_LAYERS = [("black_alone_2016", "NULL"), ("median_age_2016", "NULL"), *_FIXED_LAYERS]

MAP_LAYERS = f"""
WITH layers AS (
    SELECT fips_code AS fips, unnest([{_render_each("'{0}'", _LAYERS)}]) AS layer,
        unnest([{_render_each("coalesce({0}, 0)", _LAYERS)}]) AS layer_value,
        unnest([{_render_each("{1}::DOUBLE[]", _LAYERS)}]) AS fixed
    FROM county_list LEFT JOIN ({COUNTY_MASTER}) ON fips_code = fips
), quintiles AS (
    SELECT layer, quantile_cont(layer_value, [0, 0.2, 0.4, 0.6, 0.8, 1]) AS found
    FROM layers GROUP BY layer
)
SELECT fips, layer, layer_value,
    len([b FOR b IN coalesce(fixed, found) IF round(b, 9) <= round(layer_value, 9)])::INT
        AS map_class,
    fips IN (SELECT fips FROM ({COUNTY_POLYGONS})) AS has_shape
FROM layers JOIN quintiles USING (layer)
"""
