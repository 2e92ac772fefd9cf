"""DuckDB reference SQL for the event queries."""

from stormledger.queries.shared_sql import BOTH_PERSPECTIVES, truncate_dates_to_millis

_LOSS_DESC_ORDER = "sum(loss) DESC NULLS LAST, periodid NULLS LAST, eventid NULLS LAST, eventdate NULLS LAST"

EVENT_LOSSES = f"""
SELECT row_number() OVER (ORDER BY {_LOSS_DESC_ORDER}) AS row_no, periodid, eventid, eventdate, sum(loss) AS sum_loss
FROM losses_gu GROUP BY periodid, eventid, eventdate"""

EVENT_LOSSES_UNDATED = """
SELECT lobname, periodid, eventid, sum(loss) AS sum_loss, count(*) AS date_count, max(loss) AS largest_dated_loss
FROM (SELECT lobname, periodid, eventid, eventdate, sum(loss) AS loss FROM losses_gu GROUP BY ALL)
GROUP BY ALL"""

EVENT_LOSSES_LOCATION_MAX = """
SELECT lobname, periodid, eventid, sum(loss) AS max_loss_sum, count(*) AS location_count
FROM (SELECT lobname, periodid, eventid, locationid, max(loss) AS loss FROM losses_gu GROUP BY ALL)
GROUP BY ALL"""

PERIOD_LOSSES = f"""
WITH levels AS (
    SELECT 'Lob' AS report_level, * FROM {BOTH_PERSPECTIVES}
    UNION ALL
    SELECT 'Portfolio', * REPLACE (NULL AS lobname) FROM {BOTH_PERSPECTIVES}
),
occurrences AS (
    SELECT perspective, report_level, lobname, periodid, eventid, eventdate, sum(loss) AS loss
    FROM levels WHERE periodid IS NOT NULL GROUP BY ALL
)
SELECT perspective, report_level, lobname, periodid,
       count(*) AS occurrence_count, max(loss) AS max_loss, coalesce(sum(loss), 0) AS sum_loss
FROM occurrences GROUP BY ALL"""

LOOKUP_EVENT = f"""
WITH busiest AS (SELECT eventid FROM losses_gu WHERE eventid IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1),
sums AS (
    SELECT periodid, eventid, eventdate, lossdate, sum(loss) AS loss, region, peril, weight
    FROM {truncate_dates_to_millis("losses_gu")} JOIN busiest USING (eventid) GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY periodid, eventid, eventdate, lossdate, region, peril, weight) AS row_no, *
FROM sums"""

TOP_LOSSES = f"""
SELECT perspective, lobname, row_number() OVER (PARTITION BY perspective, lobname ORDER BY {_LOSS_DESC_ORDER}) AS rank_no,
       periodid, eventid, eventdate, sum(loss) AS sum_loss
FROM {BOTH_PERSPECTIVES} WHERE lobname IN (SELECT lobname FROM lobs)
GROUP BY perspective, lobname, periodid, eventid, eventdate
HAVING sum(loss) IS NOT NULL
QUALIFY rank_no <= 10"""

SUCCESSIVE_DIFFERENCE = """
SELECT row_number() OVER w AS row_no, loss, coalesce(loss - lag(loss) OVER w, 0) AS loss_difference
FROM (SELECT sum(loss) AS loss FROM losses_gr GROUP BY periodid, eventid, eventdate)
WINDOW w AS (ORDER BY loss DESC NULLS LAST)"""

OCCURRENCE_RETURN_PERIODS = """
WITH occurrences AS (
    SELECT periodid, eventid, eventdate, sum(loss) AS loss FROM losses_gu WHERE periodid IS NOT NULL
    GROUP BY ALL HAVING sum(loss) > 0
),
curve AS (
    SELECT DISTINCT max(loss) AS maximum, count(*) OVER (ORDER BY max(loss) DESC) AS periods_reaching
    FROM occurrences GROUP BY periodid
)
SELECT occurrences.*, periods_reaching, 250000 / periods_reaching AS returnperiod
FROM occurrences ASOF JOIN curve ON loss <= maximum"""

EVENT_SUMMARY = """
WITH occurrences AS (
    SELECT periodid, eventid, eventdate, coalesce(sum(loss), 0) AS loss
    FROM losses_gu WHERE periodid IS NOT NULL AND eventid IS NOT NULL GROUP BY ALL
)
SELECT eventid, count(*) AS occurrence_count, count(*) / 250000 AS rate, avg(loss) AS mean_loss,
       stddev_pop(loss) AS std_loss, max(loss) AS max_loss, sum(loss) / 250000 AS aal
FROM occurrences GROUP BY eventid"""

HOURS_CLAUSE_OCCURRENCES = """
WITH RECURSIVE dated AS (SELECT * FROM losses_gr WHERE periodid IS NOT NULL AND eventdate IS NOT NULL),
claims AS (
    SELECT periodid, peril, 1 AS claim_no, min(eventdate) AS opened FROM dated GROUP BY periodid, peril
    UNION ALL
    SELECT c.periodid, c.peril, c.claim_no + 1, min(d.eventdate)
    FROM claims c JOIN dated d ON d.periodid = c.periodid AND d.peril IS NOT DISTINCT FROM c.peril
    WHERE d.eventdate >= c.opened + INTERVAL 72 HOUR
    GROUP BY c.periodid, c.peril, c.claim_no
)
SELECT c.periodid, c.peril, claim_no, min(eventdate) AS first_date, max(eventdate) AS last_date,
       count(DISTINCT (eventid, eventdate)) AS occurrence_count, coalesce(sum(loss), 0) AS loss
FROM claims c JOIN dated d ON d.periodid = c.periodid AND d.peril IS NOT DISTINCT FROM c.peril
WHERE eventdate >= opened AND eventdate < opened + INTERVAL 72 HOUR
GROUP BY ALL"""
