"""Reference DuckDB SQL for the publishing query, run against the raw tables."""

from tallyhouse.plans.loyalty.sql import ENRICH_SALES
from tallyhouse.plans.outbreak.sql import CUMULATIVE_COVERAGE
from tallyhouse.plans.telemetry.sql import TELEMETRY_WAREHOUSE_BUILD

_FIRST_LOAD_CTES = ", ".join(
    f"{feed} AS (FROM main.{feed} WHERE received_at < '2024-03-01')"
    for feed in ("installs", "launch_resume", "ftue", "toy_unlock")
)
# Users inserted by the first load are not updated, even if the second contains an earlier install.
_SECOND_LOAD_SQL = TELEMETRY_WAREHOUSE_BUILD.replace(
    "ORDER BY happened, platform",
    "ORDER BY received_at >= '2024-03-01', happened, platform",
)

CATALOG_PUBLISH_JOB = f"""
SELECT 1 AS load_number, * FROM (WITH {_FIRST_LOAD_CTES} FROM ({TELEMETRY_WAREHOUSE_BUILD}))
UNION ALL SELECT 2, * FROM ({_SECOND_LOAD_SQL})
UNION ALL SELECT unnest([1, 2]), 'enriched_sales', 'table', count(*) FROM ({ENRICH_SALES})
UNION ALL SELECT unnest([1, 2]), 'percent_population_vaccinated', 'view', count(*)
          FROM ({CUMULATIVE_COVERAGE})"""
