"""Report views that are worked out anew on each read.

Spark keeps the text of a view defined in SQL and resolves it whenever the view is read. So claims that
arrive after its creation are counted, where a view made from a DataFrame would go on reading the
files that were there at first. The views stand on one another: operator versions, then claim sums
with the version in force, then the reports.

``sources`` names each raw table as SQL does: a catalog table, or a path as parquet.`/path/to/table`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimscope.functions.parsing import MONTH_KEY_PATTERN, NUMBER_PATTERN, REGION_FIXES
from claimscope.operators.dimensional import HISTORY_START, OPEN_END

def _whole_number(text: str) -> str:
    head = f"regexp_extract(trim({text}), r'^[+-]?[0-9]+(\\.[0-9])?', 0)"
    return (f"CASE WHEN trim({text}) RLIKE r'{NUMBER_PATTERN}' "
            f"THEN try_cast(round(try_cast({head} AS decimal(38,1)), 0) AS bigint) END")


def _money(text: str) -> str:
    plain = f"trim(translate({text}, '$,', ''))"
    return f"CASE WHEN {plain} RLIKE r'{NUMBER_PATTERN}' THEN try_cast(try_cast({plain} AS decimal(38,2)) AS decimal(12,2)) END"


def _region(text: str) -> str:
    name, fixes = f"upper(trim({text}))", ", ".join(f"'{wrong}', '{right}'" for wrong, right in REGION_FIXES.items())
    return f"coalesce(map({fixes})[{name}], {name})"


def operator_versions_sql(operators: str, changes: str) -> str:
    """Every operator's licence versions with the days on which they start and end.

    For one operator and day the change recorded last counts. A change equal to the values before it starts
    no version.
    """
    return f"""
        WITH points AS (
            SELECT operator_id, DATE'{HISTORY_START}' AS valid_from,
                   struct(license_status, {_whole_number('licensed_capacity')} AS licensed_capacity) AS held
            FROM {operators}
            UNION ALL
            SELECT operator_id, effective_date, max_by(struct(license_status, licensed_capacity), struct(recorded_at, change_id))
            FROM {changes} WHERE effective_date > DATE'{HISTORY_START}'
            GROUP BY operator_id, effective_date),
        compared AS (
            SELECT *, lag(held) OVER (PARTITION BY operator_id ORDER BY valid_from) AS before FROM points),
        kept AS (
            SELECT operator_id, valid_from, held,
                   lead(valid_from) OVER (PARTITION BY operator_id ORDER BY valid_from) AS next
            FROM compared WHERE before IS NULL OR NOT before <=> held)
        SELECT operator_id, trim(operator_name) AS operator_name, operator_type, {_region('region')} AS region,
               held.license_status, held.licensed_capacity, valid_from, coalesce(date_sub(next, 1), DATE'{OPEN_END}') AS valid_to
        FROM kept JOIN (SELECT operator_id, operator_name, operator_type, region FROM {operators}) USING (operator_id)"""


def versioned_claims_sql(claims: str, facilities: str, versions: str) -> str:
    """Claim sums for each facility, month and status, with the operator version in force on the month's first day."""
    first_day = f"CASE WHEN claim_month RLIKE r'{MONTH_KEY_PATTERN}' THEN try_to_date(concat(claim_month, '-01'), 'yyyy-MM-dd') END"
    return f"""
        SELECT facility_id, claim_month, claim_status, children, amount, v.*
        FROM (SELECT facility_id, claim_month, claim_status, try_sum({_whole_number('claimed_children')}) AS children,
                     try_sum({_money('claim_amount')}) AS amount
              FROM {claims} GROUP BY facility_id, claim_month, claim_status)
        JOIN (SELECT facility_id, operator_id AS owner FROM {facilities}) USING (facility_id)
        JOIN {versions} AS v ON owner = v.operator_id AND {first_day} BETWEEN v.valid_from AND v.valid_to"""


CAPACITY_AUDIT = """
    WITH months AS (
        SELECT operator_id, operator_name, region, licensed_capacity AS capacity_in_force, claim_month,
               try_sum(children) AS children, try_sum(amount) AS amount,
               CAST(try_sum(children) - licensed_capacity AS decimal(20,0)) AS excess
        FROM {claims} GROUP BY operator_id, operator_name, region, licensed_capacity, claim_month),
    valued AS (
        SELECT *, coalesce(
            CAST(try_divide(try_cast(try_multiply(amount, excess) AS decimal(27,8)), try_cast(children AS decimal(10,0))) AS decimal(38,14)),
            try_cast(try_multiply(try_cast(amount AS decimal(24,2)), CAST(try_divide(excess, CAST(children AS decimal(20,0)))
                                                                        AS decimal(15,14))) AS decimal(38,14))) AS value
        FROM months WHERE children > capacity_in_force)
    SELECT operator_id, operator_name, region, capacity_in_force, count(*) AS months_in_breach, max(children) AS peak_claimed,
           try_sum(children - capacity_in_force) AS total_excess_children,
           CAST(round(round(try_sum(value), 12), 2) AS decimal(38,2)) AS est_excess_value
    FROM valued GROUP BY operator_id, operator_name, region, capacity_in_force HAVING count(*) >= 3
    ORDER BY est_excess_value DESC NULLS LAST, operator_id, capacity_in_force"""

FUNDING_BY_REGION = """
    SELECT region, count(DISTINCT operator_id) AS operators, count(DISTINCT facility_id) AS facilities,
           try_sum(children) AS total_children_claimed, CAST(try_sum(amount) AS decimal(38,2)) AS total_funding,
           CAST(round(try_divide(try_sum(amount), CAST(try_sum(children) AS decimal(20,0))), 2) AS decimal(38,2)) AS funding_per_child
    FROM {claims} WHERE claim_status = 'Approved' GROUP BY region
    ORDER BY total_funding DESC NULLS LAST, region NULLS LAST"""

# Statement of each report over the view ``claims`` of versioned claim sums.
REPORTS = {"capacity_audit": CAPACITY_AUDIT, "funding_by_region": FUNDING_BY_REGION}


def publish(spark: SparkSession, report: str, sources: dict[str, str]) -> DataFrame:
    """Create or replace the view of a report in REPORTS and return what it gives now."""
    versions, claims = f"{report}_versions", f"{report}_claims"
    views = {versions: operator_versions_sql(sources["operators"], sources["operator_changes"]),
             claims: versioned_claims_sql(sources["subsidy_claims"], sources["facilities"], versions),
             report: REPORTS[report].format(claims=claims)}
    for name, text in views.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {text}")
    return spark.table(report)
