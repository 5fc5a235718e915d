"""Reference DuckDB SQL for the outbreak queries, run against the raw tables.

These statements favour readability over performance; tests compare the Spark results against them.
"""

_REPORTS = "(FROM deaths WHERE continent IS NOT NULL)"


def _percent_sql(part: str, whole: str) -> str:
    return f"100 * ({part})::DOUBLE / nullif({whole}, 0)"


def _top_five_sql(metric_col: str, peak_alias: str, pct_alias: str) -> str:
    return f"""
    SELECT location_name, population, max({metric_col}) AS {peak_alias},
           {_percent_sql(peak_alias, "population")} AS {pct_alias}
    FROM {_REPORTS} GROUP BY 1, 2 ORDER BY 4 DESC NULLS LAST, 1 NULLS LAST, 2 NULLS LAST LIMIT 5"""


LOCATION_SERIES = f"SELECT * EXCLUDE (continent, new_deaths) FROM {_REPORTS}"

DAILY_LOCATION_RATES = f"""
SELECT *, {_percent_sql("total_deaths", "total_cases")} AS death_percentage,
       {_percent_sql("total_cases", "population")} AS percent_population_infected
FROM ({LOCATION_SERIES})"""

TOP_INFECTION_RATES = _top_five_sql(
    "total_cases", "highest_infectioncount", "percent_population_infected"
)
TOP_DEATH_RATES = _top_five_sql(
    "total_deaths", "death_count", "death_count_per_population"
)

REGION_DEATH_RATES = f"""
SELECT continent, sum(dead)::BIGINT AS death_count_of_continent,
       {_percent_sql("sum(dead)", "sum(people)")} AS death_count_rate
FROM (SELECT continent, location_name, max(total_deaths) AS dead, max(population) AS people
      FROM {_REPORTS} GROUP BY ALL)
GROUP BY continent"""

REGION_DEATH_TOTALS = f"SELECT * EXCLUDE (death_count_rate) FROM ({REGION_DEATH_RATES})"

GLOBAL_DAILY_TOTALS = f"""
SELECT report_date, sum(new_cases)::BIGINT AS total_cases, sum(new_deaths)::BIGINT AS total_deaths,
       {_percent_sql("sum(new_deaths)", "sum(new_cases)")} AS deathpercentage
FROM {_REPORTS} GROUP BY report_date"""

CUMULATIVE_COVERAGE = f"""
SELECT *, {_percent_sql("rolling_people_vaccinated", "population")} AS percent_vaccinated
FROM (SELECT continent, location_name, report_date, population, new_vaccinations,
             (sum(new_vaccinations) OVER so_far)::BIGINT AS rolling_people_vaccinated
      FROM {_REPORTS} JOIN vaccinations USING (location_name, report_date)
      WINDOW so_far AS (PARTITION BY location_name ORDER BY report_date))"""

INCIDENCE_WITH_COVERAGE = f"""
WITH days AS (
    SELECT DISTINCT location_name, report_date, (sum(new_cases) OVER last_week)::BIGINT AS cases_7d,
           max(population) OVER (PARTITION BY location_name, report_date) AS people
    FROM {_REPORTS} WHERE location_name IS NOT NULL AND report_date IS NOT NULL
    WINDOW last_week AS (
        PARTITION BY location_name ORDER BY report_date RANGE INTERVAL 6 DAYS PRECEDING)
), doses AS (
    SELECT DISTINCT location_name, report_date, rolling_people_vaccinated AS doses_so_far
    FROM ({CUMULATIVE_COVERAGE})
)
SELECT location_name, report_date, cases_7d,
       100000 * cases_7d::DOUBLE / nullif(people, 0) AS incidence_per_100k, doses_so_far
FROM days ASOF LEFT JOIN doses USING (location_name, report_date)"""

REPORTING_AUDIT = f"""
WITH days AS (
    SELECT location_name, report_date, count(*) AS filings,
           count(DISTINCT [total_cases, total_deaths, new_cases, new_deaths, population])
               AS versions,
           max(total_cases) AS total, max(total_deaths) AS dead
    FROM {_REPORTS} WHERE location_name IS NOT NULL AND report_date IS NOT NULL GROUP BY ALL
)
SELECT d.location_name, count(*) AS report_days, count(*) FILTER (d.filings > 1) AS refiled_days,
       count(*) FILTER (d.versions > 1) AS restated_days,
       count(*) FILTER (d.total < known.total OR d.dead < mourned.dead) AS falling_days,
       coalesce(max(d.report_date - prior.report_date - 1), 0)::INT AS longest_gap_days
FROM days d
ASOF LEFT JOIN days prior
    ON d.location_name = prior.location_name AND d.report_date > prior.report_date
ASOF LEFT JOIN (FROM days WHERE total IS NOT NULL) known
    ON d.location_name = known.location_name AND d.report_date > known.report_date
ASOF LEFT JOIN (FROM days WHERE dead IS NOT NULL) mourned
    ON d.location_name = mourned.location_name AND d.report_date > mourned.report_date
GROUP BY ALL"""

OUTBREAK_REPORT_JOB = " UNION ALL ".join(
    f"""SELECT '{name}' AS output_name, count(*) AS row_count,
               sum({column})::BIGINT AS control_total FROM ({query})"""
    for name, query, column in [
        ("daily_location_rates", DAILY_LOCATION_RATES, "new_cases"),
        ("top_infection_rates", TOP_INFECTION_RATES, "highest_infectioncount"),
        ("top_death_rates", TOP_DEATH_RATES, "death_count"),
        ("region_death_rates", REGION_DEATH_RATES, "death_count_of_continent"),
        ("global_daily_totals", GLOBAL_DAILY_TOTALS, "total_cases"),
        ("cumulative_coverage", CUMULATIVE_COVERAGE, "rolling_people_vaccinated"),
    ]
)

OUTBREAK_CLEANING_JOB = f"""
WITH filed AS (
    SELECT location_name, report_date, count(*) AS n, max(population) AS people,
           max(total_cases) AS cases, max(total_deaths) AS dead
    FROM {_REPORTS} WHERE location_name IS NOT NULL AND report_date IS NOT NULL GROUP BY ALL
), calendar AS (
    SELECT location_name, unnest(generate_series(
               min(report_date), max(report_date), INTERVAL 1 DAY))::DATE AS report_date
    FROM filed GROUP BY location_name
), carried AS (
    SELECT location_name, report_date, coalesce(n, 0) AS filings,
           last_value(people IGNORE NULLS) OVER so_far AS population,
           last_value(cases IGNORE NULLS) OVER so_far AS total_cases,
           last_value(dead IGNORE NULLS) OVER so_far AS total_deaths
    FROM calendar LEFT JOIN filed USING (location_name, report_date)
    WINDOW so_far AS (PARTITION BY location_name ORDER BY report_date)
), dosed AS (
    SELECT location_name, report_date, max(new_vaccinations) AS doses FROM vaccinations GROUP BY ALL
)
SELECT d.*, d.total_cases - coalesce(eve.total_cases, 0) AS daily_cases,
       d.total_deaths - coalesce(eve.total_deaths, 0) AS daily_deaths,
       (SELECT sum(doses)::BIGINT FROM dosed
        WHERE location_name = d.location_name AND report_date <= d.report_date) AS total_doses
FROM carried d LEFT JOIN carried eve
    ON eve.location_name = d.location_name AND eve.report_date = d.report_date - 1"""
