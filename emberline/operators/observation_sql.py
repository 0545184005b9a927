"""DuckDB statements of what the weather, sensor and data-audit jobs return."""

from __future__ import annotations

from emberline.operators.mart_sql import COUNTRY_LOOKUP_SQL, COUNTRY_YEAR_MART_SQL, CURRENT_FACILITY_ROWS_SQL

AUDITED = [("country_emissions", "emissions_quantity"), ("source_emissions", "emissions_quantity"),
           ("source_emissions", "capacity"), ("source_emissions", "activity"),
           ("source_emissions", "emissions_factor"), ("source_ownership", "overall_share_percent"),
           ("sensor_readings", "value")]

QUALITY_REPORT_SQL = "SELECT *, null_count / n_rows AS null_rate, null_count / n_rows <= 0.05 AND negative_count = 0 " \
    "AS passed FROM (" + " UNION ALL ".join(f"""
  SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS n_rows,
         count(*) FILTER (WHERE {column} IS NULL OR isnan({column})) AS null_count,
         count(*) FILTER (WHERE {column} < 0) AS negative_count
  FROM {table}""" for table, column in AUDITED) + ")"

WEATHER_CELLS_SQL = """
SELECT split_part(file_name, '_', 1) AS country, file_name, time, latitude[i] AS lat, longitude[j] AS lon,
       CASE WHEN NOT isnan(t2m[i][j]) THEN t2m[i][j] END AS t, CASE WHEN NOT isnan(tp[i][j]) THEN tp[i][j] END AS p
FROM (SELECT *, unnest(range(1, len(longitude) + 1)) AS j
      FROM (SELECT *, unnest(range(1, len(latitude) + 1)) AS i FROM (SELECT DISTINCT * FROM weather_slices)))
"""

WEATHER_BY_COUNTRY_SQL = f"""
WITH l AS (SELECT iso2_code, max(iso3_code) AS iso3 FROM ({COUNTRY_LOOKUP_SQL}) GROUP BY 1
           HAVING count(DISTINCT iso3_code) = 1)
SELECT country, any_value(iso3) AS iso3, CAST(date_trunc('month', time) AS DATE) AS month,
       sum(t * cos(radians(lat))) / sum(cos(radians(lat))) FILTER (WHERE t IS NOT NULL) AS temperature_2m,
       sum(p * cos(radians(lat))) / sum(cos(radians(lat))) FILTER (WHERE p IS NOT NULL) AS total_precipitation,
       count(*) AS cells
FROM ({WEATHER_CELLS_SQL}) LEFT JOIN l ON iso2_code = upper(country) GROUP BY country, date_trunc('month', time)
"""

OBSERVATION_CORRELATION_SQL = f"""
WITH r AS (SELECT * FROM sensor_readings
           QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY ingested_at) = 1),
o AS (SELECT station_iso3 AS iso3, metric, year(ts) AS y, avg(value) AS seen FROM r WHERE value >= 0 GROUP BY ALL)
SELECT metric, CAST(y AS INTEGER) AS year, count(*) AS n,
       CASE WHEN count(*) > 1 THEN corr(seen, total_emissions_mtco2) END AS correlation
FROM o JOIN ({COUNTRY_YEAR_MART_SQL}) m ON m.iso3 = o.iso3 AND m.emission_year = y
WHERE total_emissions_mtco2 IS NOT NULL AND region_name IS DISTINCT FROM 'Aggregates' GROUP BY ALL
"""

FACILITY_WEATHER_RESPONSE_SQL = f"""
WITH f AS ({CURRENT_FACILITY_ROWS_SQL}),
l AS (
  SELECT source_id, lat, lon FROM f WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
  QUALIFY row_number() OVER (PARTITION BY source_id ORDER BY start_time DESC, gas) = 1
),
t AS (
  SELECT lat AS cell_latitude, lon AS cell_longitude, date_trunc('month', time) AS month, avg(t) AS temperature
  FROM ({WEATHER_CELLS_SQL}) WHERE t IS NOT NULL AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180 GROUP BY ALL
),
g AS (SELECT DISTINCT cell_latitude, cell_longitude FROM t),
d AS (
  SELECT source_id, cell_latitude, cell_longitude, 2 * 6371 * asin(sqrt(least(1, sin(radians(cell_latitude - lat) / 2) ** 2
           + cos(radians(lat)) * cos(radians(cell_latitude)) * sin(radians(cell_longitude - lon) / 2) ** 2))) AS distance_km
  FROM l, g
),
n AS (
  SELECT * FROM d
  QUALIFY row_number() OVER (PARTITION BY source_id ORDER BY round(distance_km, 6), cell_latitude, cell_longitude) = 1
)
SELECT f.source_id, f.gas, n.cell_latitude, n.cell_longitude, n.distance_km,
       count(*) FILTER (WHERE emissions_quantity IS NOT NULL AND temperature IS NOT NULL) AS n_pairs,
       regr_sxy(emissions_quantity, temperature) / nullif(regr_sxx(emissions_quantity, temperature), 0) AS slope,
       regr_sxy(emissions_quantity, temperature) / nullif(sqrt(regr_sxx(emissions_quantity, temperature)
         * regr_syy(emissions_quantity, temperature)), 0) AS correlation
FROM f JOIN n ON n.source_id = f.source_id
LEFT JOIN t ON t.cell_latitude = n.cell_latitude AND t.cell_longitude = n.cell_longitude
  AND t.month = date_trunc('month', f.start_time)
GROUP BY ALL
"""

OBSERVATION_SQL = {
    "facility_weather_response": FACILITY_WEATHER_RESPONSE_SQL,
    "quality_report": QUALITY_REPORT_SQL,
    "weather_by_country": WEATHER_BY_COUNTRY_SQL,
    "validate_against_observations": OBSERVATION_CORRELATION_SQL,
}
