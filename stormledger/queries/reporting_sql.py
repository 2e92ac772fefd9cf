"""DuckDB reference SQL for the reporting queries."""

from stormledger.queries.shared_sql import (
    BOTH_PERSPECTIVES,
    TARGET_RETURN_PERIODS,
    build_curve_ctes,
    build_ep_ctes,
    truncate_dates_to_millis,
)

_UNDATED_LOB_CURVES = build_curve_ctes("losses_gu", "lobname,", event="eventid")

EP_PORTFOLIO = f"""
WITH {build_curve_ctes(BOTH_PERSPECTIVES, "perspective,")}, {build_ep_ctes("perspective,")}
SELECT * FROM ep"""

EP_LOB = f"""
WITH {build_curve_ctes(BOTH_PERSPECTIVES, "perspective, lobname,")}, {build_ep_ctes("perspective, lobname,")}
SELECT perspective, lobname, lobid::DECIMAL(38, 0) AS lobid, eptype, target, loss, returnperiod
FROM ep JOIN lobs USING (lobname)"""

EP_PORTFOLIO_EXACT = f"""
WITH {build_curve_ctes("losses_gu", event="eventid")}, {build_ep_ctes(exact=True)}
SELECT eptype, loss, returnperiod FROM ep"""

EP_LOB_EXACT = f"""
WITH {_UNDATED_LOB_CURVES}, {build_ep_ctes("lobname,", exact=True)}
SELECT lobname, lobid::DECIMAL(38, 0) AS lobid, eptype, loss, returnperiod FROM ep JOIN lobs USING (lobname)"""

EP_LOB_UNROUNDED = f"""
WITH {_UNDATED_LOB_CURVES}, {build_ep_ctes("lobname,")}
SELECT lobname, lobid::DECIMAL(38, 0) AS lobid, eptype, target, loss, returnperiod FROM ep JOIN lobs USING (lobname)"""

# DuckDB divides decimals as doubles, so scale amounts to integer millionths and use integer division instead.
_LOSSES_IN_MILLIONTHS = "(SELECT * REPLACE ((loss::DECIMAL(26, 6) * 1000000)::HUGEINT AS loss) FROM losses_gu)"
EP_LOB_DECIMAL = f"""
WITH {build_curve_ctes(_LOSSES_IN_MILLIONTHS, "lobname,", event="eventid")}, {build_ep_ctes("lobname,")},
fractions AS (
    SELECT lobname, curve AS eptype, target, k, 2 * k * loss AS over_2k FROM points
    UNION ALL
    SELECT lobname, 'TCE-' || curve, target, k, 2 * running + largest - loss FROM points
),
in_last_places AS (
    SELECT *, sign(over_2k) * ((abs(over_2k) * 1000000000000 + k) // (2 * k)) AS loss,
           (500000::HUGEINT * 1000000000000000000 + k) // (2 * k) AS returnperiod
    FROM fractions
)
SELECT lobname, lobid::DECIMAL(38, 0) AS lobid, eptype, target,
       loss::DECIMAL(38, 0) * 0.000000000000000001 AS loss,
       returnperiod::DECIMAL(38, 0) * 0.000000000000000001 AS returnperiod
FROM in_last_places JOIN lobs USING (lobname)"""

STATS_LOB = f"""
WITH lines AS (SELECT perspective, lobname, sum(loss) / 250000 AS aal FROM {BOTH_PERSPECTIVES} GROUP BY ALL)
SELECT perspective,
       row_number() OVER (PARTITION BY perspective ORDER BY aal DESC NULLS LAST, lobname NULLS LAST) AS row_no,
       aal, NULL::DOUBLE AS std, NULL::DOUBLE AS cv, lobid::DECIMAL(38, 0) AS lobid, lobname
FROM lines LEFT JOIN lobs USING (lobname)"""

STATS_PORTFOLIO = """
SELECT 'GU' AS perspective, coalesce(sum(loss), 0) / 250000 AS aal, NULL::DOUBLE AS std, NULL::DOUBLE AS cv
FROM losses_gu
UNION ALL
SELECT 'GR', coalesce(sum(loss), 0) / 250000, NULL, NULL FROM losses_gr"""

PLT_LOB = f"""
SELECT perspective, periodid::DECIMAL(38, 0) AS periodid, eventid::DECIMAL(38, 0) AS eventid, eventdate, lossdate,
       sum(loss) AS loss, region, peril, weight, lobid::DECIMAL(38, 0) AS lobid, lobname
FROM {truncate_dates_to_millis(BOTH_PERSPECTIVES)}
GROUP BY ALL"""

PLT_PORTFOLIO = f"""
SELECT perspective, periodid::DECIMAL(38, 0) AS periodid, eventid::DECIMAL(38, 0) AS eventid, eventdate, lossdate,
       sum(loss) AS loss, region, peril, weight
FROM {truncate_dates_to_millis(BOTH_PERSPECTIVES)}
GROUP BY ALL"""

AAL_BY_LOB = """
SELECT row_number() OVER (ORDER BY lobname) AS row_no, lobname, coalesce(sum(loss), 0) / 50000 / 5 AS aal
FROM losses_gu WHERE lobname IS NOT NULL GROUP BY lobname"""

_LOSSES_WITH_COUNTRY = (
    "(SELECT *, string_split(locationname, '_')[1] AS country FROM losses_gu)"
)
LOSSES_BY_COUNTRY = f"""
WITH {build_curve_ctes(_LOSSES_WITH_COUNTRY, "country,")}
SELECT country, 'REPORT_' || country || '_EUR_Losses' AS report_name, target,
       250000 / least(n, 250000 // target) AS returnperiod,
       max(loss) FILTER (curve = 'OEP' AND k = least(n, 250000 // target)) AS oep,
       max(loss) FILTER (curve = 'AEP' AND k = least(n, 250000 // target)) AS aep,
       sum(loss) FILTER (curve = 'AEP') / 250000 AS aal
FROM curves, {TARGET_RETURN_PERIODS}
GROUP BY country, target, n"""


def _build_report_summary_sql(lob_ep_sql: str, portfolio_ep_sql: str) -> str:
    return f"""
    WITH contents AS (
        SELECT 'EP' AS kind, 'Lob' AS report_level, perspective, NULL::DOUBLE AS amount FROM ({lob_ep_sql})
        UNION ALL SELECT 'EP', 'Portfolio', perspective, NULL FROM ({portfolio_ep_sql})
        UNION ALL SELECT 'PLT', 'Lob', perspective, loss FROM ({PLT_LOB})
        UNION ALL SELECT 'PLT', 'Portfolio', perspective, loss FROM ({PLT_PORTFOLIO})
        UNION ALL SELECT 'STATS', 'Lob', perspective, aal FROM ({STATS_LOB})
        UNION ALL SELECT 'STATS', 'Portfolio', perspective, aal FROM ({STATS_PORTFOLIO})
    ),
    leaves AS (
        SELECT * FROM (SELECT unnest(['EP', 'PLT', 'STATS']) AS kind),
                      (SELECT unnest(['Lob', 'Portfolio']) AS report_level),
                      (SELECT unnest(['GU', 'GR']) AS perspective)
    )
    SELECT kind, report_level, perspective, count(contents.kind) AS row_count,
           CASE WHEN kind <> 'EP' THEN coalesce(sum(amount), 0) END AS amount
    FROM leaves LEFT JOIN contents USING (kind, report_level, perspective)
    GROUP BY kind, report_level, perspective"""


LOSS_REPORT = f"""
WITH commonest AS (
    SELECT country FROM {_LOSSES_WITH_COUNTRY} WHERE country IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, country LIMIT 1
)
SELECT kind, report_level, perspective,
       concat('REPORT_', (FROM commonest), '_EUR_Losses/', kind, '/', report_level, '/', perspective) AS folder,
       row_count, amount
FROM ({_build_report_summary_sql(EP_LOB, EP_PORTFOLIO)})"""

_GROUND_UP_REPORT_SUMMARY = _build_report_summary_sql(
    f"SELECT 'GU' AS perspective FROM ({EP_LOB_EXACT})",
    f"SELECT 'GU' AS perspective FROM ({EP_PORTFOLIO_EXACT})",
)
LOSS_REPORT_GROUND_UP = f"""
SELECT kind, report_level, row_count, amount FROM ({_GROUND_UP_REPORT_SUMMARY}) WHERE perspective = 'GU'"""

_REPORT_TABLE_QUERIES = {
    ("EP", "Lob", "loss"): EP_LOB,
    ("EP", "Portfolio", "loss"): EP_PORTFOLIO,
    ("PLT", "Lob", "loss"): PLT_LOB,
    ("PLT", "Portfolio", "loss"): PLT_PORTFOLIO,
    ("STATS", "Lob", "aal"): STATS_LOB,
    ("STATS", "Portfolio", "aal"): STATS_PORTFOLIO,
}
WHOLE_REPORT = " UNION ALL BY NAME ".join(
    f"SELECT '{kind}' AS kind, '{level}' AS report_level, {amount_column} AS amount, * FROM ({query})"
    for (kind, level, amount_column), query in _REPORT_TABLE_QUERIES.items()
)

REISSUE_REPORT = f"""
WITH restated AS (
    SELECT * FROM losses_gu ANTI JOIN loss_resends USING (file_id)
    UNION ALL BY NAME
    SELECT * EXCLUDE (delivery) FROM loss_resends QUALIFY delivery = max(delivery) OVER (PARTITION BY file_id)
),
issues AS (
    SELECT true AS is_old, * FROM ({WHOLE_REPORT})
    UNION ALL
    SELECT false, * FROM (WITH losses_gu AS (FROM restated) FROM ({WHOLE_REPORT}))
)
SELECT kind, report_level, perspective, lobname, eptype, target,
       count(*) FILTER (is_old) AS old_rows, count(*) FILTER (NOT is_old) AS new_rows,
       sum(amount) FILTER (is_old) AS old_amount, sum(amount) FILTER (NOT is_old) AS new_amount
FROM issues GROUP BY ALL"""
