"""DuckDB reference SQL for the statistics queries."""

from stormledger.queries.shared_sql import BOTH_PERSPECTIVES, DEDUPLICATED_LOCATIONS

STATS_WITH_DEVIATION = f"""
WITH levels AS (
    SELECT 'Lob' AS report_level, * FROM {BOTH_PERSPECTIVES}
    UNION ALL
    SELECT 'Portfolio', * REPLACE (NULL AS lobname) FROM {BOTH_PERSPECTIVES}
),
periods AS (
    SELECT perspective, report_level, lobname, periodid, coalesce(sum(loss), 0) AS x
    FROM levels WHERE periodid IS NOT NULL GROUP BY ALL
),
moments AS (
    SELECT perspective, report_level, lobname, sum(x) / 250000 AS aal, sum(x * x) / 250000 AS square
    FROM periods GROUP BY ALL
)
SELECT perspective, report_level, lobname, aal, sqrt(greatest(square - aal * aal, 0)) AS std, std / nullif(aal, 0) AS cv
FROM moments"""

AAL_BY_LOCATION = f"""
WITH located AS (
    SELECT locationid, coalesce(sum(loss) FILTER (perspective = 'GU'), 0) / 250000 AS gu_aal,
           coalesce(sum(loss) FILTER (perspective = 'GR'), 0) / 250000 AS gr_aal
    FROM {BOTH_PERSPECTIVES} WHERE locationid IS NOT NULL GROUP BY locationid
)
SELECT *, row_number() OVER w AS rank_no, sum(gu_aal) OVER w / nullif(sum(gu_aal) OVER (), 0) AS cumulative_share
FROM located WINDOW w AS (ORDER BY gu_aal DESC, locationid)"""

AAL_BY_MONTH = """
WITH months AS (
    SELECT peril, month(eventdate)::INT AS event_month,
           count(DISTINCT (periodid, eventid, eventdate)) AS occurrence_count, coalesce(sum(loss), 0) / 250000 AS aal
    FROM losses_gu GROUP BY ALL
)
SELECT *, aal / nullif(sum(aal) OVER (PARTITION BY peril), 0) AS aal_share FROM months"""

LOSS_COST_BY_ZONE = f"""
WITH covers AS (
    SELECT locnum, zonecode, 'EQ' AS peril,
           greatest(eqcv1val, 0) + greatest(eqcv2val, 0) + greatest(eqcv3val, 0) AS value
    FROM {DEDUPLICATED_LOCATIONS}
    UNION ALL
    SELECT locnum, zonecode, 'WS', greatest(wscv1val, 0) + greatest(wscv2val, 0) + greatest(wscv3val, 0)
    FROM {DEDUPLICATED_LOCATIONS}
),
sums AS (SELECT locationid AS locnum, peril, sum(loss) AS loss FROM losses_gu GROUP BY ALL)
SELECT zonecode, peril, count(*) AS location_count, sum(value) AS insured_value, coalesce(sum(loss), 0) / 250000 AS aal,
       1000 * aal / nullif(insured_value, 0) AS loss_cost
FROM covers LEFT JOIN sums USING (locnum, peril)
GROUP BY zonecode, peril"""

OCCURRENCE_FREQUENCY = """
WITH damaging AS (
    SELECT peril, periodid, sum(loss) AS loss FROM losses_gu WHERE periodid IS NOT NULL
    GROUP BY peril, periodid, eventid, eventdate HAVING sum(loss) > 0
),
periods AS (SELECT peril, count(*) AS occurrence_count, sum(loss) AS loss FROM damaging GROUP BY peril, periodid),
counts AS (
    SELECT peril, occurrence_count, count(*) AS period_count, sum(loss) AS loss FROM periods GROUP BY ALL
    UNION ALL
    SELECT peril, 0, greatest(250000 - count(*), 0), 0 FROM periods GROUP BY peril
)
SELECT peril, occurrence_count, period_count, period_count / 250000 AS probability, loss / 250000 AS aal FROM counts"""

LOB_CORRELATION = """
WITH annual AS (
    SELECT lobname, periodid, coalesce(sum(loss), 0) AS x FROM losses_gu WHERE periodid IS NOT NULL GROUP BY ALL
),
lines AS (
    SELECT lobid, lobname, coalesce(sum(x), 0) / 250000 AS mean,
           coalesce(sum(x * x), 0) / 250000 - mean * mean AS variance
    FROM lobs LEFT JOIN annual USING (lobname) GROUP BY lobid, lobname
),
joint AS (
    SELECT a.lobname AS one, b.lobname AS other, count(*) AS periods, sum(a.x * b.x) AS product
    FROM annual a JOIN annual b USING (periodid) GROUP BY ALL
)
SELECT a.lobname AS lob_a, b.lobname AS lob_b, coalesce(periods, 0) AS joint_periods,
       coalesce(product, 0) / 250000 - a.mean * b.mean AS covariance,
       CASE WHEN a.variance > 0 AND b.variance > 0 THEN covariance / sqrt(a.variance * b.variance) END AS correlation
FROM lines a JOIN lines b ON a.lobid < b.lobid LEFT JOIN joint ON one = a.lobname AND other = b.lobname"""
