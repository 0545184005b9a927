"""DuckDB SQL stating the expected results of inventory and facility queries."""

from emberline.operators.mart_sql import (
    CURRENT_COUNTRY_EMISSIONS_SQL, CURRENT_FACILITY_ROWS_SQL, STG_WB_EMISSIONS_SQL,
)

STG_CT_BUILDINGS_SQL = """
SELECT iso3_country AS iso3, sector, subsector, CAST(year(start_time) AS INTEGER) AS emission_year,
       gas, emissions_quantity AS emission_tonnes
FROM country_emissions
WHERE sector = 'buildings' AND iso3_country IS NOT NULL AND emissions_quantity IS NOT NULL
  AND NOT isnan(emissions_quantity)
"""

STG_CT_WASTE_SQL = """
WITH f AS (
  SELECT iso3_country, subsector, gas, CAST(year(start_time) AS INTEGER) AS emission_year,
         count(DISTINCT source_id) AS facility_count,
         sum(CASE WHEN isnan(capacity) THEN NULL ELSE capacity END) AS sources_emission_tonnes
  FROM source_emissions WHERE sector = 'waste' AND iso3_country IS NOT NULL GROUP BY ALL
)
SELECT c.iso3_country, c.sector, c.subsector, CAST(year(c.start_time) AS INTEGER) AS emission_year,
       c.gas, c.emissions_quantity AS country_emission_tonnes, f.facility_count,
       f.sources_emission_tonnes
FROM country_emissions c LEFT JOIN f ON f.iso3_country = c.iso3_country
 AND f.subsector = c.subsector AND f.gas = c.gas AND f.emission_year = year(c.start_time)
WHERE c.sector = 'waste' AND c.iso3_country IS NOT NULL AND c.emissions_quantity IS NOT NULL
  AND NOT isnan(c.emissions_quantity)
"""

UNIQUE_KEY_CHECK_SQL = """
SELECT source_id, gas, start_time, count(*) AS n FROM source_emissions
WHERE source_id IS NOT NULL AND gas IS NOT NULL AND start_time IS NOT NULL
GROUP BY ALL HAVING count(*) > 1
"""

NOT_NULL_CHECK_SQL = """
SELECT 'iso3_country' AS column_name, count(*) FILTER (WHERE iso3_country IS NULL) AS violations FROM country_emissions
UNION ALL SELECT 'start_time', count(*) FILTER (WHERE start_time IS NULL) FROM country_emissions
UNION ALL SELECT 'gas', count(*) FILTER (WHERE gas IS NULL) FROM country_emissions
UNION ALL SELECT 'emissions_quantity', count(*) FILTER (WHERE emissions_quantity IS NULL
                                                       OR isnan(emissions_quantity)) FROM country_emissions
"""

GAS_BREAKDOWN_SQL = f"""
SELECT sector, gas, count(*) AS n_rows, count(*) FILTER (WHERE emissions_quantity IS NULL) AS n_null,
       sum(emissions_quantity) AS emission_tonnes,
       string_agg(DISTINCT emissions_quantity_units, ',' ORDER BY emissions_quantity_units) AS units
FROM ({CURRENT_COUNTRY_EMISSIONS_SQL}) GROUP BY sector, gas
"""

CO2E_TOTALS_SQL = f"""
SELECT iso3_country, sector, CAST(year(start_time) AS INTEGER) AS emission_year,
       sum(emissions_quantity
           * CASE emissions_quantity_units WHEN 't' THEN 1 WHEN 'kt' THEN 1000 WHEN 'Mt' THEN 1000000 END
           * CASE gas WHEN 'co2' THEN 1 WHEN 'ch4' THEN 28 WHEN 'n2o' THEN 265 END) AS co2e_tonnes,
       count(DISTINCT gas) AS gases
FROM ({CURRENT_COUNTRY_EMISSIONS_SQL})
WHERE gas IN ('co2', 'ch4', 'n2o') AND emissions_quantity IS NOT NULL
  AND emissions_quantity_units IN ('t', 'kt', 'Mt')
GROUP BY ALL
"""

FACILITY_COVERAGE_SQL = f"""
WITH f AS (
  SELECT iso3_country, sector, gas, CAST(year(start_time) AS INTEGER) AS emission_year,
         count(DISTINCT source_id) AS facilities, sum(emissions_quantity) AS facility_tonnes
  FROM ({CURRENT_FACILITY_ROWS_SQL})
  WHERE iso3_country IS NOT NULL AND emissions_quantity IS NOT NULL GROUP BY ALL
), c AS (
  SELECT iso3_country, sector, gas, CAST(year(start_time) AS INTEGER) AS emission_year,
         sum(emissions_quantity) AS country_tonnes
  FROM ({CURRENT_COUNTRY_EMISSIONS_SQL}) WHERE emissions_quantity IS NOT NULL GROUP BY ALL
)
SELECT coalesce(f.iso3_country, c.iso3_country) AS iso3_country, coalesce(f.sector, c.sector) AS sector,
       coalesce(f.gas, c.gas) AS gas, coalesce(f.emission_year, c.emission_year) AS emission_year,
       f.facilities, f.facility_tonnes, c.country_tonnes,
       f.facility_tonnes / nullif(c.country_tonnes, 0) AS coverage
FROM f FULL OUTER JOIN c ON f.iso3_country = c.iso3_country AND f.sector = c.sector
 AND f.gas = c.gas AND f.emission_year = c.emission_year
"""

TOP_FACILITIES_PER_COUNTRY_SQL = f"""
WITH r AS (
  SELECT * FROM ({CURRENT_FACILITY_ROWS_SQL})
  WHERE gas = 'co2' AND iso3_country IS NOT NULL AND emissions_quantity IS NOT NULL
), a AS (
  SELECT iso3_country, CAST(year(start_time) AS INTEGER) AS emission_year, source_id,
         sum(emissions_quantity) AS annual_tonnes,
         arg_max(source_name, start_time) AS source_name, arg_max(sector, start_time) AS sector,
         arg_max(subsector, start_time) AS subsector
  FROM r GROUP BY ALL
)
SELECT iso3_country, emission_year, position, source_id, source_name, sector, subsector, annual_tonnes
FROM (SELECT *, row_number() OVER (PARTITION BY iso3_country, emission_year
                                   ORDER BY annual_tonnes DESC, source_id) AS position FROM a)
WHERE position <= 5
"""

OWNER_EMISSIONS_SQL = f"""
WITH f AS ({CURRENT_FACILITY_ROWS_SQL}),
o AS (SELECT source_id, lower(trim(parent_name)) AS owner, overall_share_percent AS share
      FROM (SELECT DISTINCT * FROM source_ownership)
      WHERE parent_name IS NOT NULL AND overall_share_percent IS NOT NULL)
SELECT owner, sector, gas, CAST(year(start_time) AS INTEGER) AS emission_year,
       count(DISTINCT source_id) AS facilities, sum(emissions_quantity * share / 100) AS attributed_tonnes
FROM f JOIN o USING (source_id) WHERE emissions_quantity IS NOT NULL GROUP BY ALL
"""

CONFIDENCE_MIX_SQL = f"""
WITH f AS ({CURRENT_FACILITY_ROWS_SQL}),
c AS (SELECT source_id, year(start_time) AS y, max(emissions_quantity) AS rating
      FROM source_confidence GROUP BY ALL),
r AS (SELECT f.sector, CAST(year(f.start_time) AS INTEGER) AS emission_year, coalesce(rating, 'unrated') AS rating,
             count(DISTINCT f.source_id) AS facilities, sum(f.emissions_quantity) AS tonnes
      FROM f LEFT JOIN c ON c.source_id = f.source_id AND c.y = year(f.start_time)
      WHERE gas = 'co2e_100yr' AND f.emissions_quantity IS NOT NULL GROUP BY ALL)
SELECT *, tonnes / nullif(sum(tonnes) OVER (PARTITION BY sector, emission_year), 0) AS share FROM r
"""

CORRECTED_FACILITY_SUMS_SQL = f"""
WITH c AS (SELECT iso3_country, sector, subsector, year(start_time) AS y, gas, sum(emissions_quantity) AS t
           FROM ({CURRENT_COUNTRY_EMISSIONS_SQL}) WHERE sector IN ('power', 'transportation', 'waste')
             AND emissions_quantity IS NOT NULL GROUP BY ALL),
f AS (SELECT iso3_country, sector, subsector, year(start_time) AS y, gas, count(DISTINCT source_id) AS n,
             sum(emissions_quantity) AS t FROM ({CURRENT_FACILITY_ROWS_SQL}) GROUP BY ALL)
SELECT c.iso3_country, c.sector, c.subsector, CAST(c.y AS INTEGER) AS emission_year, c.gas,
       c.t AS country_emission_tonnes, f.n AS facility_count, f.t AS sources_emission_tonnes
FROM c LEFT JOIN f USING (iso3_country, sector, subsector, y, gas)
"""

FACILITY_RESTATEMENTS_SQL = """
WITH s AS (SELECT source_id, gas, start_time, modified_date, any_value(iso3_country) AS iso3_country,
                  any_value(sector) AS sector,
                  any_value(CASE WHEN NOT isnan(emissions_quantity) THEN emissions_quantity END) AS q
           FROM source_emissions GROUP BY source_id, gas, start_time, modified_date),
v AS (SELECT *, row_number() OVER w AS n, count(*) OVER (PARTITION BY source_id, gas, start_time) AS versions,
             first_value(q) OVER w AS first_q
      FROM s WINDOW w AS (PARTITION BY source_id, gas, start_time ORDER BY modified_date))
SELECT iso3_country, sector, gas, CAST(year(start_time) AS INTEGER) AS emission_year, count(*) AS reported_values,
       count(*) FILTER (WHERE versions > 1) AS restated_values, sum(first_q) AS first_tonnes, sum(q) AS current_tonnes
FROM v WHERE n = versions AND iso3_country IS NOT NULL GROUP BY ALL
"""

MONTHLY_NATIONAL_EMISSIONS_SQL = f"""
WITH a AS (SELECT iso3_country, sector, gas, year(start_time) AS y, sum(emissions_quantity) AS annual
           FROM ({CURRENT_COUNTRY_EMISSIONS_SQL}) WHERE emissions_quantity IS NOT NULL GROUP BY ALL),
f AS (SELECT iso3_country, sector, gas, year(start_time) AS y, month(start_time) AS m, emissions_quantity AS q
      FROM ({CURRENT_FACILITY_ROWS_SQL}) WHERE emissions_quantity >= 0),
t AS (SELECT iso3_country, sector, gas, y, sum(q) AS total FROM f GROUP BY ALL HAVING sum(q) > 0),
p AS (SELECT iso3_country, sector, gas, y, m, sum(q) AS q FROM f GROUP BY ALL)
SELECT iso3_country, sector, gas, make_date(y, n, 1) AS month, annual AS annual_tonnes,
       coalesce(q, 0) / total AS month_share, annual * coalesce(q, 0) / total AS monthly_tonnes
FROM a JOIN t USING (iso3_country, sector, gas, y) CROSS JOIN range(1, 13) r(n)
LEFT JOIN p ON p.iso3_country = a.iso3_country AND p.sector = a.sector AND p.gas = a.gas AND p.y = a.y AND p.m = n
"""

NON_CO2_RECONCILIATION_SQL = f"""
WITH i AS (SELECT iso3_country AS iso3, year(start_time) AS y, gas, sector,
                  emissions_quantity * CASE gas WHEN 'ch4' THEN 28 ELSE 265 END / 1e6
                  * CASE emissions_quantity_units WHEN 't' THEN 1 WHEN 'kt' THEN 1e3 ELSE 1e6 END AS mt
           FROM ({CURRENT_COUNTRY_EMISSIONS_SQL}) WHERE gas IN ('ch4', 'n2o') AND emissions_quantity IS NOT NULL
             AND emissions_quantity_units IN ('t', 'kt', 'Mt')),
s AS (SELECT iso3, y, gas, sum(mt) AS inv, coalesce(sum(mt) FILTER (WHERE sector = 'agriculture'), 0) AS agri
      FROM i GROUP BY ALL),
w AS (SELECT * FROM ({STG_WB_EMISSIONS_SQL}) WHERE region_name IS DISTINCT FROM 'Aggregates'),
r AS (SELECT iso3, observation_year AS y, 'ch4' AS gas, max(methane_kt) AS rep FROM w GROUP BY ALL
      UNION ALL SELECT iso3, observation_year, 'n2o', max(nitrous_oxide_kt) FROM w GROUP BY ALL)
SELECT iso3, CAST(y AS INTEGER) AS emission_year, gas, inv AS inventory_mtco2e, rep AS reported_mtco2e,
       inv / nullif(rep, 0) AS coverage, agri / nullif(inv, 0) AS agriculture_share
FROM s FULL JOIN (SELECT * FROM r WHERE rep IS NOT NULL) USING (iso3, y, gas)
"""

FACILITY_SQL = {
    "owner_emissions": OWNER_EMISSIONS_SQL,
    "facility_confidence_mix": CONFIDENCE_MIX_SQL,
    "corrected_facility_sums": CORRECTED_FACILITY_SUMS_SQL,
    "facility_restatements": FACILITY_RESTATEMENTS_SQL,
    "monthly_national_emissions": MONTHLY_NATIONAL_EMISSIONS_SQL,
    "non_co2_reconciliation": NON_CO2_RECONCILIATION_SQL,
    "stg_ct_buildings": STG_CT_BUILDINGS_SQL,
    "stg_ct_waste": STG_CT_WASTE_SQL,
    "unique_key_check": UNIQUE_KEY_CHECK_SQL,
    "not_null_check": NOT_NULL_CHECK_SQL,
    "gas_breakdown": GAS_BREAKDOWN_SQL,
    "co2e_totals": CO2E_TOTALS_SQL,
    "facility_coverage": FACILITY_COVERAGE_SQL,
    "top_facilities_per_country": TOP_FACILITIES_PER_COUNTRY_SQL,
}
