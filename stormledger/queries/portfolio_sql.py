"""DuckDB reference SQL for the portfolio queries."""

from stormledger.queries.shared_sql import (
    DEDUPLICATED_LOCATIONS,
    TARGET_RETURN_PERIODS,
    build_curve_ctes,
)

_PERIOD_RANKS = """(
    SELECT periodid, row_number() OVER (ORDER BY coalesce(sum(loss), 0) DESC, periodid) AS k
    FROM losses_gr WHERE periodid IS NOT NULL GROUP BY periodid
)"""

TAIL_SHARE_BY_LOB = f"""
WITH lines AS (
    SELECT target, lobname, coalesce(sum(loss), 0) / (250000 // target) AS tail_loss
    FROM losses_gr JOIN {_PERIOD_RANKS} USING (periodid) JOIN {TARGET_RETURN_PERIODS} ON k <= 250000 // target
    GROUP BY target, lobname
)
SELECT *, tail_loss / nullif(sum(tail_loss) OVER (PARTITION BY target), 0) AS tail_share FROM lines"""

TAIL_SHARE_BY_LOCATION = f"""
WITH located AS (
    SELECT locationid, count(DISTINCT periodid) AS period_count, coalesce(sum(loss), 0) / 1000 AS tail_loss
    FROM losses_gr JOIN {_PERIOD_RANKS} USING (periodid) WHERE k <= 1000 GROUP BY locationid
)
SELECT *, tail_loss / nullif(sum(tail_loss) OVER (), 0) AS tail_share,
       row_number() OVER (ORDER BY tail_loss DESC, locationid NULLS LAST) AS rank_no
FROM located"""

_MARGINAL_PORTFOLIOS = """(
    SELECT lobs.lobname, book, periodid, eventid, eventdate, coalesce(loss, 0) AS loss
    FROM losses_gr, lobs, (SELECT unnest(['portfolio', 'standalone', 'without']) AS book)
    WHERE book = 'portfolio' OR (book = 'standalone') = (losses_gr.lobname IS NOT DISTINCT FROM lobs.lobname)
)"""
MARGINAL_LOB_IMPACT = f"""
WITH {build_curve_ctes(_MARGINAL_PORTFOLIOS, "lobname, book,")},
wanted AS (
    SELECT lobname, curve, target, 250000 // target AS k
    FROM lobs, (SELECT unnest(['OEP', 'AEP']) AS curve), (SELECT unnest([10000, 1000, 250, 100]) AS target)
),
results AS (
    SELECT lobname, curve, target,
           coalesce(max(loss) FILTER (book = 'portfolio'), 0) AS portfolio_loss,
           coalesce(max(loss) FILTER (book = 'standalone'), 0) AS standalone_loss,
           coalesce(max(loss) FILTER (book = 'without'), 0) AS without_loss
    FROM wanted LEFT JOIN curves USING (lobname, curve, k) GROUP BY ALL
)
SELECT *, portfolio_loss - without_loss AS marginal_loss, standalone_loss - marginal_loss AS diversification
FROM results"""

_CEDED_BY_PERIOD = """
layers(attachment, layer_limit) AS (
    VALUES (50000::BIGINT, 50000::BIGINT), (100000, 150000), (250000, 750000), (1000000, 9000000)
),
occurrences AS (
    SELECT periodid, sum(loss) AS loss FROM losses_gr WHERE periodid IS NOT NULL GROUP BY periodid, eventid, eventdate
),
periods AS (
    SELECT attachment, layer_limit, periodid, coalesce(sum(loss), 0) AS gross,
           least(sum(least(greatest(loss - attachment, 0), layer_limit)), 2 * layer_limit) AS ceded
    FROM layers LEFT JOIN occurrences ON true GROUP BY attachment, layer_limit, periodid
)"""

LAYER_LOSSES = f"""
WITH {_CEDED_BY_PERIOD}
SELECT attachment, layer_limit, sum(ceded) / 250000 AS expected_loss,
       count(*) FILTER (ceded > 0) / 250000 AS attach_probability,
       count(*) FILTER (ceded = 2 * layer_limit) / 250000 AS exhaust_probability
FROM periods GROUP BY ALL"""

AEP_NET_OF_LAYERS = f"""
WITH {_CEDED_BY_PERIOD},
totals AS (SELECT gross, sum(ceded) AS ceded FROM periods WHERE periodid IS NOT NULL GROUP BY periodid, gross),
sorted AS (
    SELECT list(gross ORDER BY gross DESC) AS before, list(ceded ORDER BY ceded DESC) AS paid,
           list(gross - ceded ORDER BY gross - ceded DESC) AS after
    FROM totals HAVING count(*) > 0
)
SELECT target, coalesce(before[250000 // target], 0) AS gross_aep, coalesce(paid[250000 // target], 0) AS ceded_aep,
       coalesce(after[250000 // target], 0) AS net_aep
FROM sorted, {TARGET_RETURN_PERIODS}"""

SOLVE_ATTACHMENT = """
WITH occurrences AS (
    SELECT lobname, sum(loss) AS loss FROM losses_gr
    WHERE periodid IS NOT NULL AND lobname IN (SELECT lobname FROM lobs)
    GROUP BY lobname, periodid, eventid, eventdate HAVING sum(loss) > 0
),
steps AS (
    SELECT *, row_number() OVER w AS k, sum(loss) OVER (w ROWS UNBOUNDED PRECEDING) AS running,
           lead(loss, 1, 0) OVER w AS next, sum(loss) OVER (PARTITION BY lobname) AS total
    FROM occurrences WINDOW w AS (PARTITION BY lobname ORDER BY loss DESC)
)
SELECT lobname, ceded_percent, (running - total * ceded_percent / 100) / k AS attachment,
       total * ceded_percent / 100 / 250000 AS ceded_aal
FROM steps JOIN (SELECT unnest([5, 10, 25, 50]) AS ceded_percent) ON running - k * next >= total * ceded_percent / 100
QUALIFY row_number() OVER (PARTITION BY lobname, ceded_percent ORDER BY k) = 1"""

_INSURED_VALUE_COLUMNS = """
    greatest(eqcv1val, 0) + greatest(eqcv2val, 0) + greatest(eqcv3val, 0) AS eq,
    greatest(wscv1val, 0) + greatest(wscv2val, 0) + greatest(wscv3val, 0) AS ws"""

ROLL_FORWARD_LOSSES = f"""
WITH before AS (SELECT locnum, {_INSURED_VALUE_COLUMNS} FROM {DEDUPLICATED_LOCATIONS}),
latest AS (
    SELECT locnum, change_type, {_INSURED_VALUE_COLUMNS} FROM location_changes WHERE change_type IN ('upsert', 'delete')
    QUALIFY row_number() OVER (PARTITION BY locnum ORDER BY changed_at DESC, change_id DESC) = 1
),
scaled AS (
    SELECT periodid, eventid, eventdate, coalesce(loss, 0) AS modelled,
           modelled * CASE WHEN change_type = 'delete' THEN 0
                           WHEN change_type = 'upsert' AND peril = 'EQ' AND before.eq > 0 THEN latest.eq / before.eq
                           WHEN change_type = 'upsert' AND peril = 'WS' AND before.ws > 0 THEN latest.ws / before.ws
                           ELSE 1 END AS rolled
    FROM losses_gu LEFT JOIN latest ON locationid = latest.locnum LEFT JOIN before ON locationid = before.locnum
),
{build_curve_ctes("(UNPIVOT scaled ON modelled, rolled INTO NAME basis VALUE loss)", "basis,")}
SELECT basis, target, coalesce(max(loss) FILTER (curve = 'OEP' AND k * target = 250000), 0) AS oep,
       coalesce(max(loss) FILTER (curve = 'AEP' AND k * target = 250000), 0) AS aep,
       coalesce(sum(loss) FILTER (curve = 'AEP'), 0) / 250000 AS aal
FROM (SELECT unnest(['modelled', 'rolled']) AS basis) CROSS JOIN {TARGET_RETURN_PERIODS} LEFT JOIN curves USING (basis)
GROUP BY ALL"""

APPLY_POLICY_TERMS = f"""
WITH claims AS (
    SELECT periodid, eventid, eventdate, locationid, accntnum, coalesce(sum(loss), 0) AS gu_loss
    FROM losses_gu LEFT JOIN {DEDUPLICATED_LOCATIONS} ON locnum = locationid WHERE locationid IS NOT NULL GROUP BY ALL
),
limited AS (SELECT *, least(greatest(gu_loss - 1000, 0), 100000) AS location_loss FROM claims),
accounts AS (
    SELECT *, sum(location_loss) OVER (PARTITION BY periodid, eventid, eventdate, accntnum) AS claimed FROM limited
)
SELECT * EXCLUDE (claimed),
       CASE WHEN accntnum IS NULL THEN location_loss
            WHEN claimed = 0 THEN 0
            ELSE least(claimed, 150000) * location_loss / claimed END AS insured_loss
FROM accounts"""
