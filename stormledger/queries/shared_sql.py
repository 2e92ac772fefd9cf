"""SQL fragments shared by the DuckDB reference queries."""

from __future__ import annotations

BOTH_PERSPECTIVES = "(SELECT 'GU' AS perspective, * FROM losses_gu UNION ALL SELECT 'GR', * FROM losses_gr)"
KNOWN_LOB_GROUND_UP_LOSSES = (
    "(SELECT * FROM losses_gu WHERE lobname IN (SELECT lobname FROM lobs))"
)
TARGET_RETURN_PERIODS = "(SELECT unnest([10000, 5000, 1000, 500, 250, 200, 100, 50, 25, 10, 5, 2]) AS target)"
DEDUPLICATED_LOCATIONS = """(
    SELECT * FROM locations WHERE locnum IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY locnum ORDER BY line_no) = 1
)"""


def truncate_dates_to_millis(relation: str) -> str:
    """Build a subquery that truncates `eventdate` and `lossdate` to millisecond precision."""
    return f"""(
        SELECT * REPLACE (
            date_trunc('millisecond', eventdate) AS eventdate, date_trunc('millisecond', lossdate) AS lossdate
        )
        FROM {relation}
    )"""


def build_curve_ctes(
    relation: str, group_keys: str = "", event: str = "eventid, eventdate"
) -> str:
    """Build the CTEs up to `curves`, which holds rank k of n and the closed-form tail conditional expectation (TCE).

    `group_keys` must be empty or end with a comma.
    """
    return f"""
    occurrences AS (
        SELECT {group_keys} periodid, {event}, sum(loss) AS loss FROM {relation} WHERE periodid IS NOT NULL GROUP BY ALL
    ),
    periods AS (
        SELECT {group_keys} 'OEP' AS curve, periodid, max(loss) AS loss FROM occurrences GROUP BY ALL
        UNION ALL
        SELECT {group_keys} 'AEP', periodid, coalesce(sum(loss), 0) FROM occurrences GROUP BY ALL
    ),
    ranks AS (
        SELECT *, row_number() OVER w AS k, count(*) OVER (PARTITION BY {group_keys} curve) AS n,
               sum(loss) OVER w AS running, first_value(loss) OVER w AS largest
        FROM periods
        WINDOW w AS (PARTITION BY {group_keys} curve ORDER BY loss DESC NULLS LAST, periodid)
    ),
    curves AS (SELECT *, CASE WHEN k > 1 THEN running / k + (largest - loss) / (2 * k) END AS tce FROM ranks)"""


def build_ep_ctes(group_keys: str = "", exact: bool = False) -> str:
    """Build two CTEs on `curves`: `points` (the rank for each target return period) and `ep` (the four EP types)."""
    nearest_clause = f"QUALIFY row_number() OVER (PARTITION BY {group_keys} curve, target ORDER BY abs(250000 / k - target), k) = 1"
    return f"""
    points AS (
        SELECT *, 250000 / k AS returnperiod FROM curves, {TARGET_RETURN_PERIODS}
        {"WHERE k * target = 250000" if exact else nearest_clause}
    ),
    ep AS (
        SELECT {group_keys} curve AS eptype, target, loss, returnperiod FROM points
        UNION ALL
        SELECT {group_keys} 'TCE-' || curve, target, tce, returnperiod FROM points
    )"""
