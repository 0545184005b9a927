"""DuckDB SQL stating the expected results of the history and inventory reports."""

from emberline.operators.mart_sql import (
    COUNTRY_LOOKUP_SQL, CURRENT_COUNTRY_EMISSIONS_SQL, CURRENT_FACILITY_ROWS_SQL, STG_WB_CONTEXT_SQL,
    STG_WB_EMISSIONS_SQL,
)

EMISSIONS_AS_KNOWN_SQL = """
WITH m AS (
  SELECT last_day(CAST(unnest(generate_series(date_trunc('month', min(modified_date)), max(modified_date),
                                              INTERVAL 1 MONTH)) AS DATE)) AS as_of FROM source_emissions
),
known AS (
  SELECT as_of, s.*, row_number() OVER (PARTITION BY as_of, source_id, gas, start_time ORDER BY modified_date DESC) AS n
  FROM m JOIN source_emissions s ON s.modified_date < m.as_of + INTERVAL 1 DAY
)
SELECT as_of, iso3_country, sector, gas, CAST(year(start_time) AS INTEGER) AS emission_year, count(*) AS known_values,
       sum(emissions_quantity) FILTER (WHERE NOT isnan(emissions_quantity)) AS tonnes
FROM known WHERE n = 1 AND iso3_country IS NOT NULL GROUP BY ALL
"""

EMISSIONS_LINEAGE_SQL = """
WITH r AS (
  SELECT * REPLACE (CASE WHEN isnan(emissions_quantity) THEN NULL ELSE emissions_quantity END AS emissions_quantity),
         row_number() OVER () AS row_id
  FROM country_emissions
),
k AS (
  SELECT *, first_value(modified_date) OVER w AS kept_date, first_value(emissions_quantity) OVER w AS kept_quantity
  FROM r WINDOW w AS (PARTITION BY iso3_country, sector, subsector, gas, start_time
                      ORDER BY modified_date DESC, emissions_quantity DESC NULLS LAST)
),
s AS (
  SELECT *, modified_date = kept_date AND emissions_quantity IS NOT DISTINCT FROM kept_quantity AS same FROM k
),
f AS (
  SELECT *, row_number() OVER (PARTITION BY iso3_country, sector, subsector, gas, start_time, same
                               ORDER BY _source_file, row_id) AS place FROM s
)
SELECT iso3_country, sector, gas, CAST(year(start_time) AS INTEGER) AS emission_year, _source_file AS source_file,
       CASE WHEN iso3_country IS NULL THEN 'no_country' WHEN NOT same THEN 'superseded' WHEN place > 1 THEN 'repeated'
            WHEN emissions_quantity IS NULL THEN 'no_quantity' ELSE 'counted' END AS fate,
       count(*) AS n_rows, sum(emissions_quantity) AS tonnes, max(modified_date) AS last_modified
FROM f GROUP BY ALL
"""

COMPLETE_FACILITY_SERIES_SQL = f"""
WITH r AS (
  SELECT *, CASE WHEN emissions_quantity IS NOT NULL THEN 'reported'
                 WHEN activity IS NOT NULL AND NOT isnan(activity) AND emissions_factor IS NOT NULL
                      AND NOT isnan(emissions_factor) AND emissions_factor_units = 't/activity' THEN 'estimated'
                 ELSE 'missing' END AS origin
  FROM ({CURRENT_FACILITY_ROWS_SQL})
),
c AS (
  SELECT r.source_id, r.gas, r.start_time, c.activity, c.emissions_factor,
         row_number() OVER (PARTITION BY r.source_id, r.gas, r.start_time ORDER BY c.start_time DESC, c.gas) AS n
  FROM r JOIN source_confidence c ON c.source_id = r.source_id AND c.start_time <= r.start_time AND r.start_time < c.end_time
  WHERE origin = 'estimated'
)
SELECT r.source_id, r.gas, r.start_time, iso3_country, sector, subsector,
       CASE origin WHEN 'estimated' THEN r.activity * r.emissions_factor ELSE emissions_quantity END AS tonnes, origin,
       c.activity AS activity_rating, c.emissions_factor AS factor_rating
FROM r LEFT JOIN c ON c.source_id = r.source_id AND c.gas = r.gas AND c.start_time = r.start_time AND c.n = 1
"""

GREENHOUSE_GAS_REPORT_SQL = f"""
WITH l AS (
  SELECT l.iso3_code, arg_max(l.region, c.ordinal) AS region
  FROM ({COUNTRY_LOOKUP_SQL}) l JOIN (SELECT name, max(ordinal) AS ordinal FROM countries GROUP BY name) c ON c.name = l.country
  GROUP BY 1
),
r AS (
  SELECT CAST(year(start_time) AS INTEGER) AS emission_year, coalesce(l.region, '') AS region, iso3_country, sector, gas,
         emissions_quantity * CASE emissions_quantity_units WHEN 't' THEN 1.0 WHEN 'kt' THEN 1e3 WHEN 'Mt' THEN 1e6 END
           * CASE gas WHEN 'co2' THEN 1.0 WHEN 'ch4' THEN 28.0 WHEN 'n2o' THEN 265.0 END AS co2e
  FROM ({CURRENT_COUNTRY_EMISSIONS_SQL}) LEFT JOIN l ON l.iso3_code = iso3_country
),
p AS (
  SELECT emission_year, CASE WHEN place > 0 THEN region END AS region, CASE WHEN place > 1 THEN iso3_country END AS iso3_country,
         CASE WHEN each_sector THEN sector END AS sector, CASE WHEN each_gas THEN gas END AS gas, co2e, iso3_country AS member
  FROM r, (SELECT unnest([0, 1, 2]) AS place), (SELECT unnest([true, false]) AS each_sector),
       (SELECT unnest([true, false]) AS each_gas)
  WHERE co2e IS NOT NULL
)
SELECT emission_year, region, iso3_country, sector, gas, sum(co2e) AS co2e_tonnes, count(DISTINCT member) AS countries
FROM p GROUP BY ALL
"""

GRIDDED_INVENTORY_SQL = f"""
WITH i AS (
  SELECT iso3_country, sector, gas, CAST(year(start_time) AS INTEGER) AS emission_year, sum(emissions_quantity
           * CASE emissions_quantity_units WHEN 't' THEN 1.0 WHEN 'kt' THEN 1e3 WHEN 'Mt' THEN 1e6 END) AS inventory
  FROM ({CURRENT_COUNTRY_EMISSIONS_SQL})
  WHERE emissions_quantity IS NOT NULL AND emissions_quantity_units IN ('t', 'kt', 'Mt') GROUP BY ALL
),
c AS (
  SELECT iso3_country, sector, gas, CAST(year(start_time) AS INTEGER) AS emission_year, floor(lat * 4) / 4 AS cell_lat,
         CASE lon WHEN 180 THEN -180 ELSE floor(lon * 4) / 4 END AS cell_lon, sum(emissions_quantity) AS weight
  FROM ({CURRENT_FACILITY_ROWS_SQL})
  WHERE emissions_quantity > 0 AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180 GROUP BY ALL
)
SELECT iso3_country, sector, gas, emission_year, cell_lat, cell_lon,
       inventory * coalesce(weight / sum(weight) OVER (PARTITION BY iso3_country, sector, gas, emission_year), 1) AS tonnes
FROM i LEFT JOIN c USING (iso3_country, sector, gas, emission_year)
"""

EMISSIONS_DRIVERS_SQL = f"""
WITH r AS (
  SELECT e.country_name, e.observation_year AS y, co2_kt AS c, population AS p, gdp_usd AS g, energy_use_pc * population AS e
  FROM ({STG_WB_EMISSIONS_SQL}) e JOIN ({STG_WB_CONTEXT_SQL}) x
    ON x.country_name = e.country_name AND x.observation_year = e.observation_year
  WHERE co2_kt > 0 AND population > 0 AND gdp_usd > 0 AND energy_use_pc > 0
),
w AS (
  SELECT b.*, a.p AS p0, a.g AS g0, a.e AS e0, a.c AS c0,
         CASE WHEN a.c = b.c THEN b.c ELSE (b.c - a.c) / ln(b.c / a.c) END AS w
  FROM r a JOIN r b ON a.country_name = b.country_name AND b.y = a.y + 1
)
SELECT country_name, CAST(y AS INTEGER) AS emission_year, c - c0 AS change_mt, w * ln(p / p0) AS population_effect,
       w * ln((g / p) / (g0 / p0)) AS wealth_effect, w * ln((e / g) / (e0 / g0)) AS energy_effect,
       w * ln((c / e) / (c0 / e0)) AS carbon_effect
FROM w
"""

REPORT_SQL = {
    "emissions_as_known": EMISSIONS_AS_KNOWN_SQL,
    "emissions_lineage": EMISSIONS_LINEAGE_SQL,
    "complete_facility_series": COMPLETE_FACILITY_SERIES_SQL,
    "greenhouse_gas_report": GREENHOUSE_GAS_REPORT_SQL,
    "gridded_inventory": GRIDDED_INVENTORY_SQL,
    "emissions_drivers": EMISSIONS_DRIVERS_SQL,
}
