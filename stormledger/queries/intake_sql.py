"""DuckDB reference SQL for the intake queries."""

from stormledger.queries.shared_sql import BOTH_PERSPECTIVES

VALIDATE_LOSS_ROWS = f"""
WITH checked AS (
    SELECT perspective, loss,
           periodid IS NULL OR eventid IS NULL OR eventdate IS NULL AS missing_key,
           periodid < 1 OR periodid > 250000 AS period_out_of_range,
           loss IS NULL AS missing_loss,
           loss < 0 AS negative_loss,
           lobs.lobid IS NULL AS unknown_lob,
           lobs.lobid IS NOT NULL AND losses.lobid IS DISTINCT FROM lobs.lobid AS wrong_lobid,
           lossdate < eventdate AS loss_before_event,
           microsecond(eventdate) % 1000 <> 0 OR microsecond(lossdate) % 1000 <> 0 AS sub_millisecond,
           weight IS NULL OR abs(weight - 1 / 250000) > 1e-12 AS odd_weight,
           missing_key OR period_out_of_range OR missing_loss OR negative_loss OR unknown_lob OR wrong_lobid
               OR loss_before_event OR sub_millisecond OR odd_weight AS any_problem
    FROM {BOTH_PERSPECTIVES} AS losses LEFT JOIN lobs USING (lobname)
),
padded AS (SELECT * FROM checked UNION ALL BY NAME SELECT unnest(['GU', 'GR']) AS perspective)
SELECT perspective, problem, count(*) FILTER (shown) AS row_count, coalesce(sum(loss) FILTER (shown), 0) AS loss_total
FROM padded UNPIVOT INCLUDE NULLS (shown FOR problem IN (COLUMNS(* EXCLUDE (perspective, loss))))
GROUP BY ALL"""

SPLIT_BY_LOB = """
SELECT lobname, lobs.lobid, count(*) AS row_count, count(DISTINCT periodid) AS period_count, sum(loss) AS total_loss
FROM losses_gu JOIN lobs USING (lobname) GROUP BY ALL"""

MERGE_RESENT_FILES = """
WITH restated AS (
    SELECT lobname, periodid, loss FROM losses_gu WHERE file_id NOT IN (SELECT file_id FROM loss_resends)
    UNION ALL
    SELECT lobname, periodid, loss FROM loss_resends QUALIFY delivery = max(delivery) OVER (PARTITION BY file_id)
),
now AS (SELECT lobname, periodid, count(*) AS row_count, coalesce(sum(loss), 0) AS sum_loss FROM restated GROUP BY ALL),
before AS (SELECT lobname, periodid, sum(loss) AS loss FROM losses_gu GROUP BY ALL)
SELECT now.*, sum_loss - coalesce(before.loss, 0) AS loss_change
FROM now LEFT JOIN before
    ON now.lobname IS NOT DISTINCT FROM before.lobname AND now.periodid IS NOT DISTINCT FROM before.periodid"""

GROSS_TO_GROUND_UP = f"""
WITH occurrences AS (
    SELECT lobname, coalesce(sum(loss) FILTER (perspective = 'GU'), 0) AS gu,
           coalesce(sum(loss) FILTER (perspective = 'GR'), 0) AS gr
    FROM {BOTH_PERSPECTIVES} GROUP BY lobname, periodid, eventid, eventdate
)
SELECT lobname,
       CASE WHEN gu < 1000 THEN 0 WHEN gu < 10000 THEN 1 WHEN gu < 100000 THEN 2 WHEN gu < 1000000 THEN 3 ELSE 4 END
           AS size_band,
       count(*) AS occurrence_count, sum(gu) AS gu_loss, sum(gr) AS gr_loss, sum(gr) / nullif(sum(gu), 0) AS gross_ratio
FROM occurrences GROUP BY ALL"""

GROSS_ABOVE_GROUND_UP = """
WITH
gu AS (SELECT periodid, eventid, eventdate, locationid, coalesce(sum(loss), 0) AS loss FROM losses_gu GROUP BY ALL),
gr AS (SELECT periodid, eventid, eventdate, locationid, coalesce(sum(loss), 0) AS loss FROM losses_gr GROUP BY ALL)
SELECT gr.* EXCLUDE (loss), gu.loss AS gu_loss, gr.loss AS gr_loss, gr.loss - gu.loss AS excess,
       CASE WHEN gu.loss IS NULL THEN 'no_ground_up' ELSE 'gross_higher' END AS problem
FROM gr LEFT JOIN gu
    ON gr.periodid IS NOT DISTINCT FROM gu.periodid AND gr.eventid IS NOT DISTINCT FROM gu.eventid
    AND gr.eventdate IS NOT DISTINCT FROM gu.eventdate AND gr.locationid IS NOT DISTINCT FROM gu.locationid
WHERE gu.loss IS NULL OR gr.loss - gu.loss > 1"""
