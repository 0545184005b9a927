"""DuckDB SQL that states the staged inputs and the country-year mart.

The statements are written independently of the Spark plans, over the raw
tables registered as views under their own names, and state the expected
results in the tests.
"""

# Text of a finite decimal number, as a full-match pattern.
_DECIMAL = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"

NATIONAL_TOTALS_LONG_SQL = f"""
WITH long AS (
  UNPIVOT national_totals ON COLUMNS(* EXCLUDE (line, c000))
  INTO NAME column_name VALUE value_text
),
heads AS (SELECT column_name, value_text AS country FROM long WHERE line = 0),
vals AS (
  SELECT column_name, TRY_CAST(c000 AS DOUBLE) AS y, TRY_CAST(value_text AS DOUBLE) AS v
  FROM long
  WHERE line <> 0
    AND regexp_full_match(c000, '{_DECIMAL}')
    AND regexp_full_match(value_text, '{_DECIMAL}')
)
SELECT CAST(trunc(y) AS INTEGER) AS year, h.country, v AS emissions_mtco2
FROM vals JOIN heads h USING (column_name)
WHERE isfinite(y) AND isfinite(v)
"""

STG_GCP_EMISSIONS_SQL = f"""
SELECT year AS emission_year, country AS country_name, emissions_mtco2
FROM ({NATIONAL_TOTALS_LONG_SQL})
WHERE country IS NOT NULL AND year IS NOT NULL AND emissions_mtco2 IS NOT NULL
"""

COUNTRY_LOOKUP_SQL = """
SELECT name AS country,
       coalesce(iso2code, '') AS iso2_code,
       coalesce(id, '') AS iso3_code,
       coalesce(region.value, '') AS region,
       coalesce(incomelevel.value, '') AS income_level
FROM (SELECT *, row_number() OVER (PARTITION BY name ORDER BY ordinal DESC) AS rn FROM countries)
WHERE rn = 1
"""


def _panel_sql(columns: dict[str, str]) -> str:
    picks = ",\n       ".join(
        f"max(value) FILTER (WHERE indicator = '{code}') AS {name}" for code, name in columns.items()
    )
    codes = ", ".join(f"'{c}'" for c in columns)
    any_value = " OR ".join(f"{n} IS NOT NULL" for n in columns.values())
    names = ", ".join(f"w.{n}" for n in columns.values())
    return f"""
WITH obs AS (
  SELECT country, indicator, TRY_CAST(TRY_CAST(date AS DOUBLE) AS INTEGER) AS year,
         CASE WHEN isnan(value) THEN NULL ELSE value END AS value
  FROM indicator_observations WHERE indicator IN ({codes})
),
w AS (
  SELECT country, year,
       {picks}
  FROM obs WHERE year BETWEEN 1990 AND 2025 GROUP BY country, year
)
SELECT w.country, l.iso2_code, l.iso3_code, l.region, l.income_level, CAST(w.year AS INTEGER) AS year,
       {names}
FROM w LEFT JOIN ({COUNTRY_LOOKUP_SQL}) l ON l.country = w.country
WHERE {any_value}
"""


WB_EMISSIONS_LOAD_SQL = _panel_sql({
    "EN.GHG.CO2.MT.CE.AR5": "co2_kt",
    "EN.GHG.CO2.PC.CE.AR5": "co2_per_capita",
    "EN.GHG.CH4.MT.CE.AR5": "methane_kt",
    "EN.GHG.N2O.MT.CE.AR5": "nitrous_oxide_kt",
})
WB_CONTEXT_LOAD_SQL = _panel_sql({
    "NY.GDP.MKTP.CD": "gdp_usd",
    "SP.POP.TOTL": "population",
    "EG.USE.PCAP.KG.OE": "energy_use_pc",
    "EG.ELC.RNEW.ZS": "renewable_pct",
})

STG_WB_CONTEXT_SQL = f"""
SELECT country AS country_name, iso3_code AS iso3, region AS region_name, income_level,
       year AS observation_year, gdp_usd, population, energy_use_pc, renewable_pct
FROM ({WB_CONTEXT_LOAD_SQL})
WHERE country IS NOT NULL AND year IS NOT NULL AND iso3_code IS NOT NULL
"""

STG_WB_EMISSIONS_SQL = f"""
SELECT country AS country_name, iso2_code AS iso2, iso3_code AS iso3, region AS region_name,
       income_level, year AS observation_year, co2_kt, co2_per_capita, methane_kt, nitrous_oxide_kt
FROM ({WB_EMISSIONS_LOAD_SQL})
WHERE country IS NOT NULL AND year IS NOT NULL AND iso3_code IS NOT NULL
"""

CURRENT_COUNTRY_EMISSIONS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY iso3_country, sector, subsector, gas, start_time
    ORDER BY modified_date DESC, emissions_quantity DESC NULLS LAST, end_time DESC,
             emissions_quantity_units DESC, temporal_granularity DESC, created_date DESC,
             _source_file DESC) AS rn
  FROM (SELECT * REPLACE (CASE WHEN isnan(emissions_quantity) THEN NULL ELSE emissions_quantity END
                          AS emissions_quantity)
        FROM country_emissions WHERE iso3_country IS NOT NULL)
) WHERE rn = 1
"""

CURRENT_FACILITY_ROWS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY source_id, gas, start_time ORDER BY modified_date DESC) AS rn
  FROM (SELECT * REPLACE (CASE WHEN isnan(emissions_quantity) THEN NULL ELSE emissions_quantity END
                          AS emissions_quantity)
        FROM source_emissions)
) WHERE rn = 1
"""

COUNTRY_YEAR_MART_SQL = f"""
WITH gcp AS ({STG_GCP_EMISSIONS_SQL}),
ctx AS ({STG_WB_CONTEXT_SQL}),
em AS (
  SELECT iso3, observation_year, arg_max(co2_kt, country_name) AS co2_kt,
         arg_max(co2_per_capita, country_name) AS co2_per_capita
  FROM ({STG_WB_EMISSIONS_SQL}) GROUP BY iso3, observation_year
),
ce AS ({CURRENT_COUNTRY_EMISSIONS_SQL}),
tonnes AS (
  SELECT iso3_country AS iso3, CAST(year(start_time) AS INTEGER) AS emission_year,
         sum(emissions_quantity) FILTER (WHERE sector = 'agriculture') AS agriculture_emission_tonnes,
         sum(emissions_quantity) FILTER (WHERE sector = 'power') AS power_emission_tonnes,
         sum(emissions_quantity) FILTER (WHERE sector = 'transportation') AS transportation_emission_tonnes,
         sum(emissions_quantity) FILTER (WHERE sector = 'waste') AS waste_emission_tonnes,
         sum(emissions_quantity) FILTER (WHERE sector = 'buildings') AS buildings_emission_tonnes
  FROM ce WHERE gas = 'co2' AND emissions_quantity IS NOT NULL GROUP BY 1, 2
),
fac AS (
  SELECT DISTINCT iso3_country AS iso3, CAST(year(start_time) AS INTEGER) AS emission_year,
         sector, source_id, source_name
  FROM ({CURRENT_FACILITY_ROWS_SQL})
  WHERE gas = 'co2' AND emissions_quantity IS NOT NULL AND iso3_country IS NOT NULL
),
counts AS (
  SELECT iso3, emission_year,
    nullif(count(DISTINCT source_id) FILTER (WHERE sector = 'agriculture'), 0) AS agriculture_facility_count,
    nullif(count(DISTINCT source_id) FILTER (WHERE sector = 'power'), 0) AS power_facility_count,
    nullif(count(DISTINCT source_id) FILTER (WHERE sector = 'transportation'), 0) AS transportation_facility_count,
    CASE WHEN count(*) FILTER (WHERE sector = 'transportation') > 0
         THEN count(DISTINCT source_name) FILTER (WHERE sector = 'transportation') END
      AS transportation_operator_count,
    nullif(count(DISTINCT source_id) FILTER (WHERE sector = 'waste'), 0) AS waste_facility_count
  FROM fac GROUP BY 1, 2
),
owners AS (
  SELECT p.iso3, p.emission_year, count(DISTINCT o.parent_name) AS n
  FROM (SELECT DISTINCT iso3, emission_year, source_id FROM fac WHERE sector = 'power') p
  JOIN source_ownership o ON o.source_id = p.source_id
  GROUP BY 1, 2
)
SELECT g.country_name, c.iso3, g.emission_year, c.region_name, c.income_level, c.population,
       c.gdp_usd, c.renewable_pct, g.emissions_mtco2 AS total_emissions_mtco2,
       e.co2_kt AS wb_co2_kt, e.co2_per_capita,
       t.agriculture_emission_tonnes, k.agriculture_facility_count,
       t.power_emission_tonnes, k.power_facility_count,
       CASE WHEN k.power_facility_count IS NOT NULL THEN coalesce(ow.n, 0) END AS power_owner_count,
       t.transportation_emission_tonnes, k.transportation_facility_count,
       k.transportation_operator_count,
       t.waste_emission_tonnes, k.waste_facility_count, t.buildings_emission_tonnes
FROM gcp g
LEFT JOIN ctx c ON c.country_name = g.country_name AND c.observation_year = g.emission_year
LEFT JOIN em e ON e.iso3 = c.iso3 AND e.observation_year = g.emission_year
LEFT JOIN tonnes t ON t.iso3 = c.iso3 AND t.emission_year = g.emission_year
LEFT JOIN counts k ON k.iso3 = c.iso3 AND k.emission_year = g.emission_year
LEFT JOIN owners ow ON ow.iso3 = c.iso3 AND ow.emission_year = g.emission_year
"""

MATCHED_MART_SQL = f"""
SELECT * FROM ({COUNTRY_YEAR_MART_SQL})
WHERE region_name IS NOT NULL AND region_name NOT IN ('', 'Aggregates')
"""
