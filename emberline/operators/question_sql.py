"""DuckDB SQL that states each mart question, for comparison in the tests.

Each statement reads the raw tables (registered as views under their own
names) through the mart statement, and is written without the Spark code.
"""

from emberline.operators.mart_sql import COUNTRY_YEAR_MART_SQL, MATCHED_MART_SQL

_B = f"WITH b AS ({MATCHED_MART_SQL})\n"
_T = "total_emissions_mtco2"


def _corr(x: str, y: str) -> str:
    return (f"CASE WHEN regr_sxx({y}, {x}) * regr_syy({y}, {x}) = 0 THEN NULL "
            f"ELSE regr_sxy({y}, {x}) / sqrt(regr_sxx({y}, {x}) * regr_syy({y}, {x})) END")


def _slope(y: str, x: str) -> str:
    return f"regr_sxy({y}, {x}) / nullif(regr_sxx({y}, {x}), 0)"


def _share(tonnes: str) -> str:
    return f"{tonnes} / nullif({_T} * 1000000.0, 0)"


TOP_EMITTERS_SQL = _B + f"""
, t AS (SELECT * FROM b WHERE {_T} IS NOT NULL)
SELECT row_number() OVER (ORDER BY {_T} DESC, country_name) AS position,
       country_name, iso3, emission_year, {_T}
FROM t WHERE emission_year = (SELECT max(emission_year) FROM t)
ORDER BY {_T} DESC, country_name LIMIT 10
"""

PER_CAPITA_RANK_SHIFT_SQL = _B + f"""
SELECT country_name, emission_year, co2_per_capita, {_T},
       rank() OVER (PARTITION BY emission_year ORDER BY co2_per_capita DESC) AS per_capita_rank,
       rank() OVER (PARTITION BY emission_year ORDER BY {_T} DESC) AS total_rank,
       total_rank - per_capita_rank AS rank_shift
FROM b WHERE co2_per_capita IS NOT NULL AND {_T} IS NOT NULL
"""

RENEWABLES_BY_INCOME_SQL = _B + """
SELECT emission_year,
       row_number() OVER (PARTITION BY emission_year ORDER BY renewable_pct DESC NULLS LAST,
                          country_name) AS position,
       country_name, renewable_pct
FROM b WHERE income_level = 'Low income'
"""

REGION_AVERAGES_SQL = _B + """
SELECT region_name, count(*) AS n_rows, avg(gdp_usd) AS avg_gdp_usd, avg(population) AS avg_population
FROM b GROUP BY region_name
"""

MANY_PLANTS_LOW_RENEWABLES_SQL = _B + """
, r AS (
  SELECT emission_year, country_name, power_facility_count, renewable_pct,
         rank() OVER (PARTITION BY emission_year ORDER BY power_facility_count DESC) AS facility_rank,
         rank() OVER (PARTITION BY emission_year ORDER BY renewable_pct ASC) AS renewable_rank
  FROM b WHERE power_facility_count IS NOT NULL AND renewable_pct IS NOT NULL
)
SELECT * EXCLUDE (n) FROM (
  SELECT *, facility_rank + renewable_rank AS score,
         row_number() OVER (PARTITION BY emission_year
                            ORDER BY facility_rank + renewable_rank, country_name) AS n
  FROM r) WHERE n = 1
"""

NULL_OR_ZERO_TOTALS_SQL = f"""
SELECT country_name, emission_year, iso3, {_T},
       CASE WHEN {_T} IS NULL THEN 'null' ELSE 'zero' END AS flag
FROM ({COUNTRY_YEAR_MART_SQL}) WHERE {_T} IS NULL OR {_T} = 0
"""

EMISSION_TREND_SQL = _B + f"""
, p AS (
  SELECT country_name, count(*) AS n_years, {_slope(_T, 'emission_year')} AS slope,
         avg({_T}) AS mean_total
  FROM b WHERE {_T} IS NOT NULL GROUP BY country_name HAVING count(*) >= 2
)
SELECT *, slope / nullif(mean_total, 0) AS relative_slope,
       CASE WHEN slope / nullif(mean_total, 0) > 0.01 THEN 'up'
            WHEN slope / nullif(mean_total, 0) < -0.01 THEN 'down'
            WHEN slope / nullif(mean_total, 0) IS NOT NULL THEN 'flat' END AS trend
FROM p
"""

RENEWABLE_GAP_SQL = _B + """
, y AS (
  SELECT emission_year,
         avg(renewable_pct) FILTER (WHERE income_level = 'High income') AS high_mean,
         avg(renewable_pct) FILTER (WHERE income_level = 'Low income') AS low_mean
  FROM b GROUP BY emission_year
), g AS (SELECT *, high_mean - low_mean AS gap FROM y)
SELECT *, (SELECT regr_sxy(gap, emission_year) / nullif(regr_sxx(gap, emission_year), 0) FROM g)
       AS gap_slope
FROM g
"""

_CHANGES = """
, c AS (
  SELECT cur.country_name, cur.emission_year, cur.co2_per_capita,
         cur.co2_per_capita - prev.co2_per_capita AS change
  FROM b cur JOIN b prev ON prev.country_name = cur.country_name
   AND prev.emission_year = cur.emission_year - 1
  WHERE cur.co2_per_capita IS NOT NULL AND prev.co2_per_capita IS NOT NULL
)
"""

STEEPEST_PER_CAPITA_RISE_SQL = _B + _CHANGES + """
SELECT row_number() OVER (ORDER BY change DESC, country_name, emission_year) AS position,
       country_name, emission_year, co2_per_capita, change
FROM c ORDER BY change DESC, country_name, emission_year LIMIT 10
"""

POWER_VS_RENEWABLES_SQL = _B + f"""
SELECT country_name, count(*) AS n,
       {_slope('power_emission_tonnes', 'renewable_pct')} AS slope,
       {_corr('renewable_pct', 'power_emission_tonnes')} AS correlation
FROM b WHERE renewable_pct IS NOT NULL AND power_emission_tonnes IS NOT NULL
GROUP BY country_name HAVING count(*) >= 2
"""

DECOUPLING_YEARS_SQL = _B + f"""
SELECT cur.country_name, cur.emission_year, cur.gdp_usd - prev.gdp_usd AS gdp_change,
       cur.{_T} - prev.{_T} AS emissions_change
FROM b cur JOIN b prev ON prev.country_name = cur.country_name
 AND prev.emission_year = cur.emission_year - 1
WHERE cur.gdp_usd IS NOT NULL AND prev.gdp_usd IS NOT NULL AND cur.{_T} IS NOT NULL
  AND prev.{_T} IS NOT NULL AND cur.gdp_usd - prev.gdp_usd > 0 AND cur.{_T} - prev.{_T} <= 0
"""

PER_CAPITA_BY_INCOME_SQL = _B + """
SELECT income_level, count(co2_per_capita) AS n_values, avg(co2_per_capita) AS avg_co2_per_capita
FROM b GROUP BY income_level
"""

REGIONAL_RENEWABLE_OUTLIER_SQL = _B + """
, d AS (
  SELECT region_name, emission_year, country_name, renewable_pct,
         avg(renewable_pct) OVER (PARTITION BY region_name, emission_year) AS region_mean
  FROM b WHERE renewable_pct IS NOT NULL
)
SELECT * EXCLUDE (n) FROM (
  SELECT *, renewable_pct - region_mean AS deviation,
         row_number() OVER (PARTITION BY region_name, emission_year
                            ORDER BY abs(renewable_pct - region_mean) DESC, country_name) AS n
  FROM d) WHERE n = 1
"""

TRANSPORT_VS_POWER_SQL = _B + f"""
, p AS (
  SELECT region_name, sum({_T} * 1000000.0) AS den,
         sum(transportation_emission_tonnes) AS tr, sum(power_emission_tonnes) AS pw
  FROM b WHERE {_T} IS NOT NULL GROUP BY region_name
), s AS (SELECT region_name, tr / nullif(den, 0) AS transportation_share,
                pw / nullif(den, 0) AS power_share FROM p)
SELECT *, CASE WHEN transportation_share > power_share THEN 'transportation'
               WHEN transportation_share < power_share THEN 'power'
               WHEN transportation_share = power_share THEN 'tie' END AS larger
FROM s
"""

AGRICULTURE_SHARE_BY_INCOME_SQL = _B + f"""
, s AS (SELECT income_level, {_share('agriculture_emission_tonnes')} AS share FROM b)
SELECT income_level, count(share) AS n_shares, avg(share) AS mean_share,
       count(*) FILTER (WHERE share > 0.25) / count(share) AS frac_above
FROM s GROUP BY income_level HAVING count(share) > 0
"""

CARBON_INTENSITY_RANK_SQL = _B + f"""
SELECT country_name, emission_year, {_T} * 1000000.0 / gdp_usd AS intensity,
       rank() OVER (PARTITION BY emission_year ORDER BY {_T} * 1000000.0 / gdp_usd DESC)
         AS intensity_rank
FROM b WHERE {_T} IS NOT NULL AND gdp_usd > 0
"""

LOW_FOOTPRINT_HIGH_POPULATION_SQL = _B + """
, q AS (SELECT emission_year, quantile_cont(co2_per_capita, 0.5) AS median_per_capita,
               quantile_cont(population, 0.75) AS population_q3 FROM b GROUP BY emission_year)
SELECT b.country_name, b.emission_year, b.co2_per_capita, b.population,
       q.median_per_capita, q.population_q3
FROM b JOIN q USING (emission_year)
WHERE b.co2_per_capita < q.median_per_capita AND b.population > q.population_q3
"""

OWNERS_VS_RENEWABLES_SQL = _B + f"""
SELECT count(*) FILTER (WHERE power_owner_count IS NOT NULL AND renewable_pct IS NOT NULL) AS n,
       {_corr('CAST(power_owner_count AS DOUBLE)', 'renewable_pct')} AS correlation
FROM b
"""

SECTOR_MIX_SQL = _B + ", l AS (" + " UNION ALL ".join(
    f"SELECT country_name, emission_year, '{s}' AS sector, {s}_emission_tonnes AS emission_tonnes, {_T} FROM b"
    for s in ["agriculture", "power", "transportation", "waste", "buildings"]
) + f""")
SELECT country_name, emission_year, sector, emission_tonnes, {_share('emission_tonnes')} AS share
FROM l WHERE emission_tonnes IS NOT NULL
"""

DOMINANT_SECTOR_SQL = _B + ", l AS (" + " UNION ALL ".join(
    f"SELECT country_name, emission_year, '{s}' AS sector, {s}_emission_tonnes AS t FROM b"
    for s in ["agriculture", "power", "transportation", "waste", "buildings"]
) + f"""), top AS (
  SELECT * EXCLUDE (n) FROM (
    SELECT *, row_number() OVER (PARTITION BY country_name, emission_year ORDER BY t DESC, sector) AS n
    FROM l WHERE t IS NOT NULL) WHERE n = 1
)
SELECT b.country_name, b.emission_year, b.income_level, b.region_name, top.sector AS dominant_sector,
       top.t AS dominant_tonnes, top.t / nullif(b.{_T} * 1000000.0, 0) AS dominant_share
FROM b JOIN top USING (country_name, emission_year)
"""

WASTE_PER_FACILITY_SQL = _B + f"""
, w AS (SELECT * FROM b WHERE waste_facility_count > 0 AND waste_emission_tonnes IS NOT NULL)
SELECT country_name, emission_year, waste_facility_count, waste_emission_tonnes,
       waste_emission_tonnes / waste_facility_count AS tonnes_per_facility,
       (SELECT {_corr('CAST(waste_facility_count AS DOUBLE)', 'waste_emission_tonnes')} FROM w)
         AS correlation
FROM w
"""

GDP_EMISSIONS_CORRELATION_SQL = _B + f"""
SELECT emission_year, count(*) AS n, {_corr('gdp_usd', _T)} AS correlation
FROM b WHERE gdp_usd IS NOT NULL AND {_T} IS NOT NULL GROUP BY emission_year
"""

RENEWABLES_SIGNIFICANCE_SQL = _B + f"""
, r AS (
  SELECT emission_year, count(*) AS n, {_corr('renewable_pct', 'co2_per_capita')} AS r
  FROM b WHERE renewable_pct IS NOT NULL AND co2_per_capita IS NOT NULL GROUP BY emission_year
)
SELECT *, CASE WHEN r IS NOT NULL AND n >= 3 AND abs(r) <> 1
               THEN r * sqrt((n - 2) / (1 - r * r)) END AS t
FROM r
"""

PEER_ZSCORES_SQL = _B + """
, p AS (
  SELECT country_name, emission_year, income_level, co2_per_capita,
         avg(co2_per_capita) OVER (PARTITION BY income_level, emission_year) AS peer_mean,
         stddev_samp(co2_per_capita) OVER (PARTITION BY income_level, emission_year) AS peer_sd
  FROM b WHERE co2_per_capita IS NOT NULL
)
SELECT *, (co2_per_capita - peer_mean) / nullif(peer_sd, 0) AS z FROM p
"""

SECTOR_RECONCILIATION_SQL = _B + f"""
, s AS (
  SELECT country_name, emission_year, {_T},
         (agriculture_emission_tonnes IS NULL)::INT + (power_emission_tonnes IS NULL)::INT
         + (transportation_emission_tonnes IS NULL)::INT + (waste_emission_tonnes IS NULL)::INT
         + (buildings_emission_tonnes IS NULL)::INT AS missing_sectors,
         CASE WHEN coalesce(agriculture_emission_tonnes, power_emission_tonnes,
                            transportation_emission_tonnes, waste_emission_tonnes,
                            buildings_emission_tonnes) IS NOT NULL
              THEN (coalesce(agriculture_emission_tonnes, 0) + coalesce(power_emission_tonnes, 0)
                    + coalesce(transportation_emission_tonnes, 0) + coalesce(waste_emission_tonnes, 0)
                    + coalesce(buildings_emission_tonnes, 0)) / 1000000.0 END AS sector_sum_mt
  FROM b WHERE {_T} IS NOT NULL
)
SELECT country_name, emission_year, {_T}, sector_sum_mt, CAST(missing_sectors AS INTEGER) AS missing_sectors,
       sector_sum_mt / nullif({_T}, 0) AS ratio,
       CASE WHEN abs(sector_sum_mt / nullif({_T}, 0) - 1) > 0.2 THEN 'outside'
            WHEN sector_sum_mt / nullif({_T}, 0) IS NOT NULL THEN 'within' END AS status
FROM s
"""

YEARLY_CHANGE_ANOMALIES_SQL = _B + _CHANGES + """
, q AS (SELECT quantile_cont(change, 0.05) AS low_cut, quantile_cont(change, 0.95) AS high_cut FROM c)
SELECT country_name, emission_year, change,
       CASE WHEN change < low_cut THEN 'low' ELSE 'high' END AS direction, low_cut, high_cut
FROM c, q WHERE change < low_cut OR change > high_cut
"""

EMISSIONS_FORECAST_SQL = _B + f"""
, f AS (
  SELECT country_name, {_slope(_T, 'emission_year')} AS slope,
         regr_avgy({_T}, emission_year) - {_slope(_T, 'emission_year')} * regr_avgx({_T}, emission_year)
           AS intercept,
         max(emission_year) AS last_year
  FROM b WHERE {_T} IS NOT NULL GROUP BY country_name HAVING count(*) >= 2
)
SELECT country_name, CAST(last_year + h AS INTEGER) AS forecast_year,
       intercept + slope * (last_year + h) AS forecast_mtco2, slope
FROM f, range(1, 6) r(h)
"""

DASHBOARD_FEEDS_SQL = f"""
WITH m AS (SELECT * FROM ({COUNTRY_YEAR_MART_SQL})
           WHERE income_level IS NOT NULL AND income_level NOT IN ('', 'Aggregates'))
SELECT income_level, emission_year, count(*) AS countries, sum({_T}) AS {_T},
       sum(population) FILTER (WHERE {_T} IS NOT NULL AND population IS NOT NULL) AS population,
       sum({_T} * 1000000.0) FILTER (WHERE {_T} IS NOT NULL AND population IS NOT NULL)
         / nullif(sum(population) FILTER (WHERE {_T} IS NOT NULL AND population IS NOT NULL), 0)
         AS t_per_capita
FROM m GROUP BY income_level, emission_year
"""

COMPARE_COUNTRIES_SQL = f"""
WITH top AS ({TOP_EMITTERS_SQL}),
m AS (SELECT * FROM ({COUNTRY_YEAR_MART_SQL}) WHERE {_T} IS NOT NULL),
a AS (SELECT country_name FROM top WHERE position = 1),
bb AS (SELECT country_name FROM top WHERE position = 2)
SELECT emission_year,
       (SELECT country_name FROM a) AS country_a,
       max({_T}) FILTER (WHERE country_name = (SELECT country_name FROM a)) AS total_a,
       (SELECT country_name FROM bb) AS country_b,
       max({_T}) FILTER (WHERE country_name = (SELECT country_name FROM bb)) AS total_b,
       total_a - total_b AS difference
FROM m WHERE country_name IN (SELECT country_name FROM a UNION ALL SELECT country_name FROM bb)
GROUP BY emission_year
"""

QUESTION_SQL = {
    "top_emitters": TOP_EMITTERS_SQL,
    "per_capita_rank_shift": PER_CAPITA_RANK_SHIFT_SQL,
    "renewables_by_income": RENEWABLES_BY_INCOME_SQL,
    "region_averages": REGION_AVERAGES_SQL,
    "many_plants_low_renewables": MANY_PLANTS_LOW_RENEWABLES_SQL,
    "null_or_zero_totals": NULL_OR_ZERO_TOTALS_SQL,
    "emission_trend": EMISSION_TREND_SQL,
    "renewable_gap": RENEWABLE_GAP_SQL,
    "steepest_per_capita_rise": STEEPEST_PER_CAPITA_RISE_SQL,
    "power_vs_renewables": POWER_VS_RENEWABLES_SQL,
    "decoupling_years": DECOUPLING_YEARS_SQL,
    "per_capita_by_income": PER_CAPITA_BY_INCOME_SQL,
    "regional_renewable_outlier": REGIONAL_RENEWABLE_OUTLIER_SQL,
    "transport_vs_power": TRANSPORT_VS_POWER_SQL,
    "agriculture_share_by_income": AGRICULTURE_SHARE_BY_INCOME_SQL,
    "carbon_intensity_rank": CARBON_INTENSITY_RANK_SQL,
    "low_footprint_high_population": LOW_FOOTPRINT_HIGH_POPULATION_SQL,
    "owners_vs_renewables": OWNERS_VS_RENEWABLES_SQL,
    "sector_mix": SECTOR_MIX_SQL,
    "dominant_sector": DOMINANT_SECTOR_SQL,
    "waste_per_facility": WASTE_PER_FACILITY_SQL,
    "gdp_emissions_correlation": GDP_EMISSIONS_CORRELATION_SQL,
    "renewables_significance": RENEWABLES_SIGNIFICANCE_SQL,
    "peer_zscores": PEER_ZSCORES_SQL,
    "compare_countries": COMPARE_COUNTRIES_SQL,
    "sector_reconciliation": SECTOR_RECONCILIATION_SQL,
    "yearly_change_anomalies": YEARLY_CHANGE_ANOMALIES_SQL,
    "emissions_forecast": EMISSIONS_FORECAST_SQL,
    "dashboard_feeds": DASHBOARD_FEEDS_SQL,
}
