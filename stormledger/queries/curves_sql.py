"""DuckDB reference SQL for the curve queries."""

from stormledger.queries.shared_sql import (
    DEDUPLICATED_LOCATIONS,
    KNOWN_LOB_GROUND_UP_LOSSES,
    TARGET_RETURN_PERIODS,
    build_curve_ctes,
    build_ep_ctes,
)

_TCE_TRAPEZOID_CTES = """
rates AS (SELECT *, k / 250000 AS cumrate, 1 / (k / 250000) AS rps FROM curves),
areas AS (
    SELECT *, (loss - lead(loss) OVER w) * (cumrate + lead(cumrate) OVER w) / 2 AS area
    FROM rates WINDOW w AS (PARTITION BY curve ORDER BY k)
),
tails AS (
    SELECT *, CASE WHEN loss IS NOT NULL THEN sum(area) OVER earlier * rps END AS tail
    FROM areas WINDOW earlier AS (PARTITION BY curve ORDER BY k ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)"""

OEP_CURVE = f"""
WITH {build_curve_ctes("losses_gu")}, {_TCE_TRAPEZOID_CTES}
SELECT k AS rank_no, periodid, loss AS max_loss, 1 / 250000 AS rate, cumrate, rps,
       area AS tce_oep_1, tail AS tce_oep_2, loss + tail AS tce_oep_final
FROM tails WHERE curve = 'OEP'"""

AEP_CURVE = f"""
WITH {build_curve_ctes("losses_gu")}, {_TCE_TRAPEZOID_CTES}
SELECT k AS rank_no, periodid, loss AS s_sum_loss, 1 / 250000 AS rate, cumrate, rps,
       area AS tce_aep_1, tail AS tce_aep_2, loss + tail AS tce_aep_final
FROM tails WHERE curve = 'AEP'"""

_AUTO_LOSSES = "(SELECT * FROM losses_gu WHERE lobname = 'AUTO')"
_AUTO_EVENTS = f"(SELECT * REPLACE (coalesce(loss, 0) AS loss) FROM {_AUTO_LOSSES} WHERE eventid IS NOT NULL)"

SINGLE_LOB_CURVES = f"""
WITH {build_curve_ctes(_AUTO_EVENTS, event="eventid")}, {_TCE_TRAPEZOID_CTES}
SELECT curve, k AS rank_no, periodid, loss, cumrate, rps,
       area AS tce_1, round_even(tail, 6) AS tce_2, loss + round_even(tail, 6) AS tce_final
FROM tails"""

SINGLE_LOB_EP_EXPORT = (
    f"WITH {build_curve_ctes(_AUTO_LOSSES)}, {build_ep_ctes()} SELECT * FROM ep"
)

EP_CUSTOM_SETTINGS = f"""
WITH {build_curve_ctes("losses_gu")},
rates AS (SELECT *, round_even(k / 270000, 6) AS c FROM curves),
areas AS (
    SELECT *, (lag(loss) OVER w - loss) * (lag(c) OVER w + c) AS area
    FROM rates WINDOW w AS (PARTITION BY curve ORDER BY k)
),
tails AS (SELECT *, loss + sum(area) OVER (PARTITION BY curve ORDER BY k) / (2 * c) AS expectation FROM areas),
points AS (
    SELECT * FROM tails, (SELECT unnest([1000000, 190000, 20000, 2475, 975, 475, 72, 7.5, 1])::DOUBLE AS target)
    QUALIFY row_number() OVER (PARTITION BY curve, target ORDER BY abs(1 / c - target), k) = 1
)
SELECT curve AS eptype, target, loss, 1 / c AS returnperiod FROM points
UNION ALL
SELECT 'TCE-' || curve, target, expectation, 1 / c FROM points"""

LOOKUP_PERIOD = f"""
WITH {build_curve_ctes(KNOWN_LOB_GROUND_UP_LOSSES, "lobname,")},
busiest AS (SELECT eventid FROM losses_gu WHERE eventid IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)
SELECT lobname, curve, periodid, loss, k AS rank_no, 250000 / k AS returnperiod
FROM curves WHERE periodid IN (SELECT periodid FROM losses_gu JOIN busiest USING (eventid))"""

_REGION_PERIL_BREAKDOWNS = """(
    SELECT 'region_peril' AS breakdown, * FROM losses_gr
    UNION ALL SELECT 'region', * REPLACE (NULL AS peril) FROM losses_gr
    UNION ALL SELECT 'peril', * REPLACE (NULL AS region) FROM losses_gr
    UNION ALL SELECT 'total', * REPLACE (NULL AS region, NULL AS peril) FROM losses_gr
)"""
EP_BY_REGION_PERIL = f"""
WITH {build_curve_ctes(_REGION_PERIL_BREAKDOWNS, "breakdown, region, peril,")}
SELECT breakdown, region, peril, target, 250000 / k AS returnperiod,
       max(loss) FILTER (curve = 'OEP') AS oep, max(loss) FILTER (curve = 'AEP') AS aep
FROM curves JOIN {TARGET_RETURN_PERIODS} ON k = least(n, 250000 // target)
GROUP BY breakdown, region, peril, target, k"""

_ACCOUNT_LOSSES = f"""(
    SELECT accntnum, periodid, eventid, eventdate, coalesce(loss, 0) AS loss
    FROM losses_gr JOIN {DEDUPLICATED_LOCATIONS} ON locnum = locationid WHERE accntnum IS NOT NULL
)"""
EP_BY_ACCOUNT = f"""
WITH {build_curve_ctes(_ACCOUNT_LOSSES, "accntnum,")}
SELECT accntnum, target AS returnperiod, max(loss) FILTER (curve = 'OEP') AS oep,
       max(loss) FILTER (curve = 'AEP') AS aep, max(tce) FILTER (curve = 'AEP') AS tce_aep
FROM curves JOIN {TARGET_RETURN_PERIODS} ON k = 250000 // target
GROUP BY accntnum, target"""

_ZONE_LOSSES = (
    f"(SELECT * FROM losses_gu JOIN {DEDUPLICATED_LOCATIONS} ON locnum = locationid)"
)
APPROX_EP_BY_ZONE = f"""
WITH {build_curve_ctes(_ZONE_LOSSES, "zonecode,")}
SELECT zonecode, target, n AS period_count, loss AS aep
FROM curves JOIN {TARGET_RETURN_PERIODS} ON k = least(n, 250000 // target)
WHERE curve = 'AEP' AND target IN (1000, 250, 100, 50, 10)"""

EXCEEDANCE_AT_THRESHOLDS = f"""
WITH {build_curve_ctes("losses_gu", "lobname,")},
wanted AS (
    SELECT lobname, curve, threshold
    FROM lobs, (SELECT unnest(['OEP', 'AEP']) AS curve),
         (SELECT unnest([1000, 10000, 100000, 1000000, 10000000])::BIGINT AS threshold)
),
counts AS (
    SELECT lobname, curve, threshold, count(*) FILTER (loss > threshold) AS period_count
    FROM wanted LEFT JOIN curves USING (lobname, curve) GROUP BY ALL
)
SELECT *, period_count / 250000 AS probability, 250000 / nullif(period_count, 0) AS returnperiod FROM counts"""

SAMPLE_CONVERGENCE = """
WITH totals AS (
    SELECT (periodid - 1) // 50000 + 1 AS own, coalesce(sum(loss), 0) AS loss
    FROM losses_gu WHERE periodid BETWEEN 1 AND 250000 GROUP BY periodid
),
sorted AS (
    SELECT sample_no, list(loss ORDER BY loss DESC) FILTER (own = sample_no) AS alone,
           list(loss ORDER BY loss DESC) AS pooled
    FROM (SELECT unnest([1, 2, 3, 4, 5]) AS sample_no) LEFT JOIN totals ON own <= sample_no
    GROUP BY sample_no
)
SELECT sample_no, target,
       coalesce(list_sum(alone), 0) / 50000 AS sample_aal, coalesce(alone[50000 // target], 0) AS sample_aep,
       coalesce(list_sum(pooled), 0) / (50000 * sample_no) AS pooled_aal,
       coalesce(pooled[50000 * sample_no // target], 0) AS pooled_aep
FROM sorted, (SELECT unnest([10000, 1000, 250, 100]) AS target)"""

REDUCED_PERIOD_SET = f"""
WITH {build_curve_ctes("losses_gu")},
kept AS (
    SELECT periodid, row_number() OVER (ORDER BY k) AS new_periodid FROM curves WHERE curve = 'AEP' AND k % 25 = 13
)
SELECT new_periodid, periodid, eventid, eventdate, lobname, coalesce(sum(loss), 0) AS loss, 0.0001::DOUBLE AS weight
FROM losses_gu JOIN kept USING (periodid)
GROUP BY ALL"""
