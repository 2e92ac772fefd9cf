"""DuckDB reference SQL for the exposure queries."""

from stormledger.queries.shared_sql import DEDUPLICATED_LOCATIONS

_VALID_LOCATIONS = """(
    SELECT *, row_number() OVER (ORDER BY locnum) AS position FROM locations
    WHERE locnum IN (SELECT locnum FROM locations GROUP BY locnum HAVING count(*) = 1)
)"""

LOCATION_COVERAGES = f"""
SELECT row_number() OVER (ORDER BY locnum, losstype) AS loccvgid, locnum AS locid, losstype, losstype + 6 AS labelid,
       CASE losstype WHEN 2 THEN 3 ELSE 0 END AS covgmode, [eqcv1val, eqcv2val, eqcv3val][losstype] AS valueamt,
       1 AS peril, 1 AS isvalid, 12 AS bipoi,
       'USD' AS valuecur, 'USD' AS limitcur, 'USD' AS deductcur, 'USD' AS nonrankingdeductcur,
       (loccvgid - 1) // 30000 AS shard
FROM {_VALID_LOCATIONS}, (SELECT unnest([1, 2, 3]) AS losstype)"""

EARTHQUAKE_DETAILS = f"""
SELECT position AS eqdetid, locnum AS locid, (position - 1) // 10000 AS shard,
       100 AS pcntcomplt, 1 AS isvalid, -1 AS di,
       '9999-12-31 00:00:00' AS startdate, startdate AS compdate, startdate AS yearupgrad, startdate AS yearspnklr,
       'USD' AS sitelimcur, 'USD' AS sitededcur, 'USD' AS combinedlimcur, 'USD' AS combineddedcur,
       'USD' AS nonrankingsitededcur, 'USD' AS nonrankingcombineddedcur,
       ' ' AS mmi_version, ' ' AS rmsclass, ' ' AS isoclass, ' ' AS atcclass, ' ' AS fireclass, ' ' AS userclass,
       ' ' AS atcocc, ' ' AS sicocc, ' ' AS isoocc, ' ' AS ibcocc, ' ' AS userocc
FROM {_VALID_LOCATIONS}"""

EXPOSURE_LOAD = f"""
WITH loaded AS (
    SELECT shard, 'loccvg' AS table_name, loccvgid AS id, locid, valueamt FROM ({LOCATION_COVERAGES})
    UNION ALL
    SELECT shard, 'eqdet', eqdetid, locid, NULL FROM ({EARTHQUAKE_DETAILS})
)
SELECT shard, table_name, count(*) AS row_count, min(id) AS first_id, max(id) AS last_id,
       min(locid) AS min_locid, max(locid) AS max_locid, sum(valueamt) AS value_total
FROM loaded GROUP BY ALL"""

SHARD_LOCATIONS_IN_FILE_ORDER = """
SELECT line_no, locnum, row_number() OVER (ORDER BY line_no) AS locid, (locid - 1) // 10000 AS shard FROM locations"""

UNPIVOT_WIND_COVERAGES = """
SELECT * EXCLUDE (wscv1val, wscv2val, wscv3val), [wscv1val, wscv2val, wscv3val][losstype] AS valueamt,
       CASE losstype WHEN 2 THEN 3 ELSE 0 END AS covgmode, losstype + 6 AS labelid
FROM locations, (SELECT unnest([1, 2, 3]) AS losstype)"""

READ_LOCATION_FILE = r"""
WITH split AS (
    SELECT line_no, regexp_extract_all(line_text || chr(9), '("(?:[^"]|"")*"|[^\t]*)\t', 1) AS fields
    FROM location_lines WHERE line_text <> ''
),
unquoted AS (
    SELECT line_no,
           [nullif(if(regexp_full_match(x, '"([^"]|"")*"'), replace(x[2:-2], '""', '"'), x), '') FOR x IN fields] AS f
    FROM split WHERE len(fields) = 10
),
checked AS (
    SELECT *,
        [regexp_full_match(x, '[+-]?\d+') AND try_cast(x AS BIGINT) IS NOT NULL FOR x IN f[1:2] IF x IS NOT NULL]
        || [regexp_full_match(x, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            AND coalesce(isfinite(try_cast(x AS DOUBLE)), false) FOR x IN f[5:10] IF x IS NOT NULL] AS valid
    FROM unquoted
)
SELECT line_no, try_cast(f[1] AS BIGINT) AS locnum, try_cast(f[2] AS BIGINT) AS accntnum,
       f[3] AS locname, f[4] AS cntrycode,
       try_cast(f[5] AS DOUBLE) AS eqcv1val, try_cast(f[6] AS DOUBLE) AS eqcv2val, try_cast(f[7] AS DOUBLE) AS eqcv3val,
       try_cast(f[8] AS DOUBLE) AS wscv1val, try_cast(f[9] AS DOUBLE) AS wscv2val, try_cast(f[10] AS DOUBLE) AS wscv3val
FROM checked WHERE NOT list_contains(valid, false)"""

TARGET_COLUMN_PLAN = """
WITH described AS (
    SELECT table_name, column_name, ordinal_position, table_name = 'loccvg' AS cover, column_name AS name,
           EXISTS (
               SELECT 1 FROM target_keys k
               WHERE k.table_name = c.table_name AND k.column_name = c.column_name AND referenced_table IS NOT NULL
           ) AS is_foreign
    FROM target_columns c WHERE table_name IN ('loccvg', 'eqdet')
),
ruled AS (
    SELECT *,
        CASE WHEN name = 'ISVALID' OR (cover AND name = 'PERIL') THEN '1'
             WHEN cover AND name = 'BIPOI' THEN '12'
             WHEN cover AND name IN ('VALUECUR', 'LIMITCUR', 'DEDUCTCUR', 'NONRANKINGDEDUCTCUR') THEN 'USD'
             WHEN cover THEN NULL
             WHEN name = 'PCNTCOMPLT' THEN '100'
             WHEN name = 'DI' THEN '-1'
             WHEN name IN ('STARTDATE', 'COMPDATE', 'YEARUPGRAD', 'YEARSPNKLR') THEN '9999-12-31 00:00:00'
             WHEN name IN ('SITELIMCUR', 'SITEDEDCUR', 'COMBINEDLIMCUR', 'COMBINEDDEDCUR',
                           'NONRANKINGSITEDEDCUR', 'NONRANKINGCOMBINEDDEDCUR') THEN 'USD'
        END AS own_default,
        CASE WHEN name = CASE WHEN cover THEN 'LOCCVGID' ELSE 'EQDETID' END THEN 'generated'
             WHEN name = 'LOCID' OR (cover AND name IN ('VALUEAMT', 'LOSSTYPE', 'LABELID', 'COVGMODE')) THEN 'mapped'
             WHEN is_foreign THEN 'omitted'
             WHEN NOT cover AND name IN ('MMI_VERSION', 'RMSCLASS', 'ISOCLASS', 'ATCCLASS', 'FIRECLASS', 'USERCLASS',
                                         'ATCOCC', 'SICOCC', 'ISOOCC', 'IBCOCC', 'USEROCC') THEN 'blank'
             WHEN own_default IS NOT NULL THEN 'specific'
             ELSE 'default'
        END AS fill_rule
    FROM described
)
SELECT table_name, column_name, ordinal_position, fill_rule,
       CASE fill_rule WHEN 'blank' THEN ' ' WHEN 'specific' THEN own_default WHEN 'default' THEN '0' END AS fill_value
FROM ruled"""

VALIDATE_LOCATIONS = """
WITH lines AS (SELECT *, [eqcv1val, eqcv2val, eqcv3val, wscv1val, wscv2val, wscv3val] AS amounts FROM locations),
checked AS (
    SELECT line_no, locnum,
           locnum IS NULL AS missing_locnum,
           count(locnum) OVER (PARTITION BY locnum) > 1 AS repeated_locnum,
           list_count(amounts) < 6 AS missing_value,
           list_min(amounts) < 0 AS negative_value,
           latitude IS NULL OR longitude IS NULL OR abs(latitude) > 90 OR abs(longitude) > 180
               OR (latitude = 0 AND longitude = 0) AS bad_coordinates
    FROM lines
)
SELECT line_no, locnum, problem
FROM checked UNPIVOT (shown FOR problem IN (COLUMNS(* EXCLUDE (line_no, locnum))))
WHERE shown"""

_LATEST_CHANGES = """(
    SELECT * FROM location_changes WHERE locnum IS NOT NULL AND change_type IN ('upsert', 'delete')
    QUALIFY row_number() OVER (PARTITION BY locnum ORDER BY changed_at DESC, change_id DESC) = 1
)"""

UPDATE_LOADED_EXPOSURE = f"""
WITH loaded AS {_VALID_LOCATIONS}, winners AS {_LATEST_CHANGES},
upserts AS (SELECT locnum, [eqcv1val, eqcv2val, eqcv3val] AS amounts FROM winners WHERE change_type = 'upsert'),
afterwards AS (
    SELECT position, locnum, [eqcv1val, eqcv2val, eqcv3val] AS amounts FROM loaded ANTI JOIN winners USING (locnum)
    UNION ALL
    SELECT position, locnum, amounts FROM loaded JOIN upserts USING (locnum)
    UNION ALL
    SELECT (SELECT count(*) FROM loaded) + row_number() OVER (ORDER BY locnum), locnum, amounts
    FROM upserts ANTI JOIN loaded USING (locnum)
)
SELECT if(losstype IS NULL, 'eqdet', 'loccvg') AS table_name,
       coalesce(3 * (position - 1) + losstype, position) AS row_id, (position - 1) // 10000 AS shard,
       locnum AS locid, losstype, amounts[losstype] AS valueamt
FROM afterwards, (SELECT unnest([NULL, 1, 2, 3]) AS losstype)"""

MERGE_LOCATION_CHANGES = f"""
WITH winners AS {_LATEST_CHANGES}
SELECT locnum, eqcv1val, eqcv2val, eqcv3val, wscv1val, wscv2val, wscv3val, change_id
FROM winners WHERE change_type = 'upsert'
UNION ALL
SELECT locnum, eqcv1val, eqcv2val, eqcv3val, wscv1val, wscv2val, wscv3val, NULL
FROM {DEDUPLICATED_LOCATIONS} WHERE locnum NOT IN (SELECT locnum FROM winners)"""

EXPOSURE_TOTALS = """
WITH covers AS (
    SELECT 'EQ' AS peril, cntrycode, zonecode, eqcv1val AS one, eqcv2val AS two, eqcv3val AS three FROM locations
    UNION ALL
    SELECT 'WS', cntrycode, zonecode, wscv1val, wscv2val, wscv3val FROM locations
),
levels AS (
    SELECT 'zone' AS area_level, * FROM covers
    UNION ALL SELECT 'country', * REPLACE (NULL AS zonecode) FROM covers
    UNION ALL SELECT 'portfolio', * REPLACE (NULL AS cntrycode, NULL AS zonecode) FROM covers
)
SELECT peril, area_level, cntrycode, zonecode, count(*) AS line_count, sum(greatest(one, 0)) AS building,
       sum(greatest(two, 0)) AS contents, sum(greatest(three, 0)) AS interruption,
       building + contents + interruption AS total_value
FROM levels GROUP BY peril, area_level, cntrycode, zonecode"""
