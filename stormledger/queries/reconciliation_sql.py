"""DuckDB reference SQL for the reconciliation queries."""

from stormledger.queries import reporting_sql
from stormledger.queries.shared_sql import (
    build_curve_ctes,
    build_ep_ctes,
    truncate_dates_to_millis,
)

READ_LOSS_EXTRACT = r"""
WITH split AS (
    SELECT line_no, [nullif(nullif(field, ''), 'NULL') FOR field IN string_split(line_text, ',')] AS f
    FROM extract_lines
),
checked AS (
    SELECT *,
        [regexp_full_match(x, '[+-]?\d+') AND try_cast(x AS BIGINT) IS NOT NULL FOR x IN f[2:4] IF x IS NOT NULL]
        || [regexp_full_match(x, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            AND coalesce(isfinite(try_cast(x AS DOUBLE)), false) FOR x IN [f[5], f[10]] IF x IS NOT NULL]
        || [strftime(try_cast(x AS TIMESTAMP), '%Y-%m-%d %H:%M:%S.%g') IS NOT DISTINCT FROM x
            FOR x IN f[6:7] IF x IS NOT NULL] AS valid
    FROM split WHERE len(f) = 10
)
SELECT line_no, f[1] AS lobname, try_cast(f[2] AS BIGINT) AS lobid, try_cast(f[3] AS BIGINT) AS eventid,
       try_cast(f[4] AS BIGINT) AS periodid, try_cast(f[5] AS DOUBLE) AS weight,
       try_cast(f[6] AS TIMESTAMP) AS eventdate, try_cast(f[7] AS TIMESTAMP) AS lossdate,
       f[8] AS region, f[9] AS peril, try_cast(f[10] AS DOUBLE) AS loss
FROM checked WHERE NOT list_contains(valid, false)"""

_LOB_AND_EXTRACT = f"""(
    SELECT 'left' AS side, periodid, eventid, eventdate, lossdate, loss FROM losses_gu WHERE lobname = 'AUTO'
    UNION ALL
    SELECT 'right', periodid, eventid, eventdate, lossdate, loss FROM ({READ_LOSS_EXTRACT})
)"""
_OCCURRENCES = f"(SELECT side, periodid, eventid, eventdate, sum(loss) AS loss FROM {_LOB_AND_EXTRACT} GROUP BY ALL)"

_BOTH_RUNS = """(
    SELECT 'left' AS side, * EXCLUDE (locationname, locationid, file_id) FROM losses_gu
    UNION ALL BY NAME
    SELECT 'right' AS side, * REPLACE (loss::DOUBLE AS loss) FROM losses_prior
)"""


def _build_diff_by_position_sql(relation: str) -> str:
    return f"""
    WITH numbered AS (
        SELECT *, row_number() OVER (PARTITION BY side ORDER BY loss DESC NULLS LAST) AS row_no FROM {relation}
    )
    SELECT row_no, l.loss AS left_loss, r.loss AS right_loss, l.loss - r.loss AS loss_difference,
           CASE WHEN l.side IS NULL OR r.side IS NULL THEN 'unpaired'
                WHEN loss_difference > 1 THEN 'over' WHEN loss_difference < -1 THEN 'under' END AS verdict
    FROM (FROM numbered WHERE side = 'left') l FULL JOIN (FROM numbered WHERE side = 'right') r USING (row_no)
    WHERE verdict IS NOT NULL"""


def _build_diff_by_key_sql(relation: str, keys: str, loss_expr: str) -> str:
    return f"""
    SELECT {keys}, sum({loss_expr}) FILTER (side = 'left') AS left_loss, sum({loss_expr}) FILTER (side = 'right') AS right_loss,
           left_loss - right_loss AS loss_difference,
           CASE WHEN min(side) = max(side) THEN min(side) || '_only'
                WHEN (left_loss IS NULL) <> (right_loss IS NULL) THEN 'null_mismatch'
                WHEN loss_difference > 1 THEN 'over' WHEN loss_difference < -1 THEN 'under' END AS verdict
    FROM {truncate_dates_to_millis(relation)} GROUP BY {keys} HAVING verdict IS NOT NULL"""


RECONCILE_EVENT_LOSSES = _build_diff_by_position_sql(_OCCURRENCES)

RECONCILE_PERIOD_MAXIMA = _build_diff_by_position_sql(
    f"(SELECT side, max(loss) AS loss FROM {_OCCURRENCES} WHERE periodid IS NOT NULL GROUP BY side, periodid)"
)

RECONCILE_EVENTS_BY_KEY = _build_diff_by_key_sql(
    _LOB_AND_EXTRACT, "periodid, eventid, eventdate", "coalesce(loss, 0)"
)

RECONCILE_PLT = _build_diff_by_key_sql(
    _BOTH_RUNS,
    "periodid, eventid, eventdate, lossdate, region, peril, weight, lobid, lobname",
    "loss",
)

RECONCILE_EP_TABLES = f"""
WITH {build_curve_ctes(_BOTH_RUNS, "side, lobname,")}, {build_ep_ctes("side, lobname,")}
SELECT lobname, eptype, target, max(loss) FILTER (side = 'left') AS loss_file1,
       max(loss) FILTER (side = 'right') AS loss_file2, loss_file1 - loss_file2 AS loss_difference
FROM ep WHERE lobname IN (SELECT lobname FROM lobs) GROUP BY lobname, eptype, target"""

RECONCILE_AAL = f"""
WITH occurrences AS (
    SELECT lobname, sum(coalesce(loss, 0)) FILTER (side = 'left') AS now,
           sum(coalesce(loss, 0)) FILTER (side = 'right') AS before
    FROM {_BOTH_RUNS} GROUP BY lobname, periodid, eventid, eventdate
)
SELECT lobname, coalesce(sum(before), 0) / 250000 AS prior_aal, coalesce(sum(now), 0) / 250000 AS current_aal,
       coalesce(sum(now) FILTER (before IS NULL), 0) / 250000 AS added_aal,
       coalesce(sum(before) FILTER (now IS NULL), 0) / 250000 AS dropped_aal,
       coalesce(sum(now - before), 0) / 250000 AS revalued_aal
FROM occurrences GROUP BY lobname"""

COMPARE_TABLES = f"""
WITH l AS (SELECT * EXCLUDE (side) FROM {_BOTH_RUNS} WHERE side = 'left'),
r AS (SELECT * EXCLUDE (side) FROM {_BOTH_RUNS} WHERE side = 'right'),
tagged AS (
    SELECT lobname, 'left' AS tag FROM l
    UNION ALL SELECT lobname, 'right' FROM r
    UNION ALL SELECT lobname, 'only_left' FROM (FROM l EXCEPT ALL FROM r)
    UNION ALL SELECT lobname, 'only_right' FROM (FROM r EXCEPT ALL FROM l)
)
SELECT lobname, count(*) FILTER (tag = 'left') AS left_rows, count(*) FILTER (tag = 'right') AS right_rows,
       count(*) FILTER (tag = 'only_left') AS only_left, count(*) FILTER (tag = 'only_right') AS only_right,
       left_rows = right_rows AS same_count, only_left = 0 AND only_right = 0 AS identical
FROM tagged GROUP BY lobname"""

COMPARE_AND_STACK = f"""
WITH cents AS (
    SELECT side, lobname, periodid, round_even(coalesce(loss, 0), 2)::DECIMAL(28, 2) AS loss
    FROM {_BOTH_RUNS} WHERE periodid IS NOT NULL AND lobname IN (SELECT lobname FROM lobs)
),
exports AS (
    SELECT side, lobname, periodid, max(loss)::DOUBLE AS loss, sum(loss)::DOUBLE AS sum_loss FROM cents GROUP BY ALL
),
differing AS (SELECT lobname FROM exports GROUP BY lobname, periodid, loss, sum_loss HAVING count(*) = 1)
SELECT lobname, row_number() OVER w AS row_no, CASE side WHEN 'left' THEN 'File1' ELSE 'File2' END AS source_tag,
       periodid, loss, sum_loss, loss - sum_loss AS loss_sum_loss_difference,
       coalesce(loss - lag(loss) OVER w, 0) AS loss_difference
FROM exports WHERE lobname NOT IN (FROM differing)
WINDOW w AS (PARTITION BY lobname ORDER BY side, periodid)"""

COMPARE_EVENT_EXPORTS = f"""
WITH numbered AS (
    SELECT side, periodid, eventid, eventdate, sum(loss) AS loss,
           row_number() OVER (PARTITION BY side ORDER BY sum(loss) DESC, periodid, eventid, eventdate) AS row_no
    FROM {_BOTH_RUNS} GROUP BY side, periodid, eventid, eventdate
)
SELECT row_no,
       l.periodid AS periodid_file1, l.eventid AS eventid_file1, l.eventdate AS eventdate_file1, l.loss AS loss_file1,
       r.periodid AS periodid_file2, r.eventid AS eventid_file2, r.eventdate AS eventdate_file2, r.loss AS loss_file2,
       l.loss - r.loss AS loss_difference
FROM (FROM numbered WHERE side = 'left') l FULL JOIN (FROM numbered WHERE side = 'right') r USING (row_no)"""

_BOTH_LEVELS = f"""(
    SELECT 'Lob' AS report_level, * FROM {_BOTH_RUNS}
    UNION ALL
    SELECT 'Portfolio', * REPLACE (NULL AS lobid, NULL AS lobname) FROM {_BOTH_RUNS}
)"""
RECONCILE_REPORTS = f"""
WITH {build_curve_ctes(_BOTH_LEVELS, "side, report_level, lobname,")}, {build_ep_ctes("side, report_level, lobname,")},
amounts AS (
    SELECT DISTINCT side, 'EP' AS kind, report_level, (lobname, eptype, returnperiod)::VARCHAR AS key, loss
    FROM ep WHERE report_level = 'Portfolio' OR lobname IN (SELECT lobname FROM lobs)
    UNION ALL
    SELECT side, 'PLT', report_level,
           (periodid, eventid, eventdate, lossdate, region, peril, weight, lobid, lobname)::VARCHAR, sum(loss)
    FROM {truncate_dates_to_millis(_BOTH_LEVELS)} GROUP BY ALL
    UNION ALL
    SELECT side, 'STATS', 'Lob', lobname, sum(loss) / 250000 FROM {_BOTH_RUNS} GROUP BY ALL
    UNION ALL
    SELECT side, 'STATS', 'Portfolio', NULL, coalesce(sum(loss), 0) / 250000
    FROM (SELECT unnest(['left', 'right']) AS side) LEFT JOIN {_BOTH_RUNS} USING (side) GROUP BY side
),
pairs AS (
    SELECT kind, report_level, string_agg(side ORDER BY side) AS sides, count(loss) AS known,
           abs(sum(loss) FILTER (side = 'left') - sum(loss) FILTER (side = 'right')) AS difference
    FROM amounts GROUP BY kind, report_level, key
)
SELECT kind, report_level, 'GU' AS perspective, true AS same_schema, count(sides) AS compared_rows,
       count(*) FILTER (sides = 'left') AS only_left, count(*) FILTER (sides = 'right') AS only_right,
       count(*) FILTER (sides = 'left,right' AND (known = 1 OR difference > 1)) AS differing,
       max(difference) AS largest_difference, only_left + only_right + differing = 0 AS agrees
FROM (FROM (SELECT unnest(['EP', 'PLT', 'STATS']) AS kind), (SELECT unnest(['Lob', 'Portfolio']) AS report_level))
LEFT JOIN pairs USING (kind, report_level)
GROUP BY kind, report_level HAVING compared_rows > 0 OR (kind, report_level) <> ('EP', 'Lob')"""

_KNOWN_LOB_ROUNDED_LOSSES = f"""(
    SELECT * REPLACE (round_even(loss, 2)::DECIMAL(28, 2) AS loss) FROM {_BOTH_RUNS} SEMI JOIN lobs USING (lobname)
)"""

STACK_IDENTICAL_EP_FILES = f"""
WITH {build_curve_ctes(_KNOWN_LOB_ROUNDED_LOSSES, "side, lobname,")}, {build_ep_ctes("side, lobname,")},
differing AS (SELECT lobname FROM ep GROUP BY lobname, eptype, target, loss, returnperiod HAVING count(*) = 1)
SELECT lobname, lobid::DECIMAL(38, 0) AS lobid, if(side = 'left', 'File1', 'File2') AS source_tag, eptype, target,
       loss::DOUBLE AS loss, returnperiod, 0 * loss::DOUBLE AS loss_difference
FROM ep JOIN lobs USING (lobname) ANTI JOIN differing USING (lobname)"""

RECONCILE_STORED_EXPORTS = f"""
WITH sums AS (
    SELECT 'left' AS side, periodid, eventid, eventdate, coalesce(sum(loss), 0) AS loss
    FROM {truncate_dates_to_millis("losses_gu")} WHERE lobname = 'AUTO' GROUP BY ALL
    UNION ALL
    SELECT 'right', periodid, eventid, eventdate, coalesce(sum(loss), 0) FROM ({READ_LOSS_EXTRACT}) GROUP BY ALL
),
shared AS (SELECT * FROM sums QUALIFY count(*) OVER (PARTITION BY periodid, eventid, eventdate) = 2),
files AS (
    SELECT 'events' AS export_name, * FROM shared
    UNION ALL BY NAME
    SELECT 'maxima' AS export_name, side, periodid, max(loss) AS loss FROM shared WHERE periodid NOTNULL GROUP BY ALL
),
numbered AS (
    SELECT *, row_number() OVER w AS row_no FROM files
    WINDOW w AS (PARTITION BY export_name, side ORDER BY loss DESC, periodid, eventid, eventdate)
)
SELECT export_name, row_no, l.periodid AS left_periodid, l.eventid AS left_eventid, l.eventdate AS left_eventdate,
       l.loss AS left_loss, r.periodid AS right_periodid, r.eventid AS right_eventid, r.eventdate AS right_eventdate,
       r.loss AS right_loss, l.loss - r.loss AS loss_difference, if(loss_difference > 0, 'over', 'under') AS verdict
FROM (FROM numbered WHERE side = 'left') l JOIN (FROM numbered WHERE side = 'right') r USING (export_name, row_no)
WHERE abs(loss_difference) > 1"""

_KEYED_AMOUNT = """
    kind, report_level, perspective, amount::DOUBLE AS amount, true AS present,
    (lobid::BIGINT, lobname, eptype, target, periodid::BIGINT, eventid::BIGINT, eventdate, lossdate, region, peril,
     weight) AS key"""

SIGN_OFF_REPORT = f"""
WITH keys AS (
    SELECT kind, report_level, perspective, key, count(ours.present) > 0 AS in_report, count(theirs.present) AS copies,
           max(abs(ours.amount - theirs.amount)) AS difference,
           bool_or(ours.present AND theirs.present AND (ours.amount ISNULL) <> (theirs.amount ISNULL)) AS null_mismatch
    FROM (SELECT {_KEYED_AMOUNT} FROM ({reporting_sql.WHOLE_REPORT})) ours
    FULL JOIN (SELECT {_KEYED_AMOUNT} FROM expected_report) theirs USING (kind, report_level, perspective, key)
    GROUP BY ALL
)
SELECT kind, report_level, perspective, count(*) AS compared_keys, count(*) FILTER (copies = 0) AS only_in_report,
       count(*) FILTER (NOT in_report) AS only_in_export, count(*) FILTER (copies > 1) AS repeated,
       count(*) FILTER (difference > 1 OR null_mismatch) AS differing, max(difference) AS largest_difference,
       only_in_report + only_in_export + repeated + differing = 0 AS agrees
FROM keys GROUP BY kind, report_level, perspective"""
