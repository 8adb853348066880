"""DuckDB statements that state what some jobs return, for testing them.

Each constant is a complete DuckDB query over the raw tables registered as
views under their own names, written independently of the Spark code from
the jobs' definitions, for the default run settings (run day 2026-10-15,
lateness window 3 days, home country ``Calandra``). Tests run both and
compare the results.
"""

from __future__ import annotations

# Clean events of every event day in [{first}, {last}] built from loads up to 2 days later.
_CLEAN = r"""
clean AS (
  SELECT * FROM (
    SELECT r.*, row_number() OVER (PARTITION BY group_id, action_title, start_time ORDER BY id) AS rn
    FROM (
      SELECT *, DATE '1970-01-01' + CAST(floor(start_time / 86400000) AS INTEGER) AS event_date
      FROM action_log
      WHERE start_time IS NOT NULL
        AND NOT (product_id = '2102' AND action_title = 'sys_1001')
    ) r
    WHERE event_date BETWEEN DATE '{first}' AND DATE '{last}'
      AND date_diff('day', event_date, CAST(try_strptime(put_date, '%Y%m%d') AS DATE)) BETWEEN 0 AND 2
  ) WHERE rn = 1
),
company_alias AS (SELECT raw, min(canonical) AS canonical FROM code_aliases WHERE kind = 'company' GROUP BY raw),
parsed AS (
  SELECT c.*,
    coalesce(a.canonical, c.company) AS company_out,
    regexp_extract(remote_addr, '\[(\d{{1,3}})\.(\d{{1,3}})\.(\d{{1,3}})\.(\d{{1,3}})', ['a', 'b', 'c', 'd']) AS q
  FROM clean c LEFT JOIN company_alias a ON a.raw = c.company
),
with_ip AS (
  SELECT *,
    CASE WHEN q.a <> '' AND TRY_CAST(q.a AS BIGINT) <= 255 AND TRY_CAST(q.b AS BIGINT) <= 255
              AND TRY_CAST(q.c AS BIGINT) <= 255 AND TRY_CAST(q.d AS BIGINT) <= 255
         THEN TRY_CAST(q.a AS BIGINT) * 16777216 + TRY_CAST(q.b AS BIGINT) * 65536 + TRY_CAST(q.c AS BIGINT) * 256 + TRY_CAST(q.d AS BIGINT)
    END AS ip
  FROM parsed
),
ce AS (
  SELECT w.id, w.event_date, w.start_time, w.group_id, w.action_title,
    CASE WHEN w.company_out = 'partner_click' THEN '2105' ELSE w.product_id END AS product_id,
    w.company_out AS company,
    CASE
      WHEN position('Windows' IN w.os) > 0 THEN coalesce(
        substr(list_filter(string_split(w.hardware, ','), lambda x: starts_with(x, 'deviceId:'))[-1], 10),
        string_split(w.hardware, ',')[7])
      WHEN TRY_CAST(w.log_version AS DOUBLE) > 1 THEN CASE
        WHEN coalesce(substr(list_filter(string_split(w.os, ','), lambda x: starts_with(x, 'deviceId:'))[-1], 10), '') <> ''
        THEN substr(list_filter(string_split(w.os, ','), lambda x: starts_with(x, 'deviceId:'))[-1], 10)
        ELSE w.group_id END
      ELSE CASE
        WHEN length(regexp_extract(w.os, 'DeviceId\(IMEI\):(\d+)', 1)) > 0 THEN regexp_extract(w.os, 'DeviceId\(IMEI\):(\d+)', 1)
        WHEN length(w.group_id) <> 13 THEN w.group_id
        ELSE '' END
    END AS device_id,
    w.active_user, w.passive_obj, w.remote_addr, g.country, g.province, g.city, g.district,
    w.log_version, w.hardware, w.os, w.soft
  FROM with_ip w LEFT JOIN ip_ranges g ON w.ip BETWEEN g.start_ip AND g.end_ip
)"""


def clean_cte(first: str = "2026-10-15", last: str = "2026-10-15") -> str:
    """``WITH`` list (without the keyword) ending in ``ce``: clean events of [first, last]."""
    return _CLEAN.format(first=first, last=last)


CLEAN_EVENTS_DAILY = "WITH " + clean_cte() + """
SELECT id, event_date, start_time, group_id, action_title, product_id, company, device_id, active_user,
       passive_obj, remote_addr, country, province, city, district, log_version, hardware, os, soft
FROM ce"""

# Device sessions of [{first}, {last}] with the launch rule evaluated on sorted distinct times.
_SESSIONS = r""",
sess_in AS (
  SELECT * FROM ce
  WHERE country = 'Calandra' AND coalesce(product_id, '') <> '' AND coalesce(device_id, '') <> ''
    AND NOT starts_with(action_title, 'sys_4')
),
times AS (SELECT DISTINCT product_id, company, device_id, group_id, event_date, start_time FROM sess_in),
gaps AS (
  SELECT *, start_time - lag(start_time) OVER (PARTITION BY product_id, company, device_id, group_id, event_date ORDER BY start_time) AS gap
  FROM times
),
launch AS (
  SELECT product_id, company, device_id, group_id, event_date,
    1 + count(*) FILTER (WHERE gap > 900000) AS launch_count,
    CAST(floor((coalesce(sum(gap) FILTER (WHERE gap <= 900000), 0) + 500) / 1000) AS BIGINT) AS launch_used_time
  FROM gaps GROUP BY ALL
),
agg AS (
  SELECT product_id, company, device_id, group_id, event_date,
    arg_max(remote_addr, (start_time, remote_addr)) FILTER (WHERE remote_addr IS NOT NULL) AS remote_addr,
    arg_max(province, (start_time, province)) FILTER (WHERE province IS NOT NULL) AS province,
    arg_max(city, (start_time, city)) FILTER (WHERE city IS NOT NULL) AS city,
    arg_max(district, (start_time, district)) FILTER (WHERE district IS NOT NULL) AS district,
    max(active_user) AS active_user, min(start_time) AS first_access_time, max(start_time) AS last_access_time,
    count(*) AS action_count
  FROM sess_in GROUP BY ALL
),
ds AS (
  SELECT a.*, l.launch_count, l.launch_used_time
  FROM agg a JOIN launch l USING (product_id, company, device_id, group_id, event_date)
)"""

REPAIR_CLEAN_EVENTS = "WITH " + clean_cte("2026-09-01", "2026-10-31") + """,
every AS (
  SELECT DISTINCT ON (group_id, action_title, start_time)
    id, DATE '1970-01-01' + CAST(floor(start_time / 86400000) AS INTEGER) AS event_date, group_id, action_title, start_time
  FROM action_log
  WHERE start_time >= 1788220800000 AND start_time < 1793491200000 AND NOT (product_id = '2102' AND action_title = 'sys_1001')
  ORDER BY id
)
SELECT e.event_date, e.group_id, e.action_title, e.start_time, CASE WHEN c.id IS NULL THEN 'missing' ELSE 'changed' END AS difference,
  c.id AS stored_id, e.id AS rebuilt_id
FROM every e LEFT JOIN ce c ON c.group_id IS NOT DISTINCT FROM e.group_id AND c.action_title IS NOT DISTINCT FROM e.action_title
  AND c.start_time = e.start_time
WHERE c.id IS DISTINCT FROM e.id"""

DEVICE_SESSIONS = "WITH " + clean_cte() + _SESSIONS.replace("USING (product_id, company, device_id, group_id, event_date)", "ON a.product_id IS NOT DISTINCT FROM l.product_id AND a.company IS NOT DISTINCT FROM l.company AND a.device_id = l.device_id AND a.group_id IS NOT DISTINCT FROM l.group_id AND a.event_date = l.event_date").replace("SELECT a.*, l.launch_count", "SELECT a.*, l.launch_count") + """
SELECT product_id, company, device_id, group_id, event_date, remote_addr, province, city, district, active_user,
       first_access_time, last_access_time, action_count, launch_count, launch_used_time
FROM ds"""

_SESSIONS_SAFE = _SESSIONS.replace(
    "USING (product_id, company, device_id, group_id, event_date)",
    "ON a.product_id IS NOT DISTINCT FROM l.product_id AND a.company IS NOT DISTINCT FROM l.company AND a.device_id = l.device_id AND a.group_id IS NOT DISTINCT FROM l.group_id AND a.event_date = l.event_date",
)

_DAILY = """,
vd AS (
  SELECT product_id, company, active_user, device_id, event_date,
    arg_max(remote_addr, (last_access_time, remote_addr)) FILTER (WHERE remote_addr IS NOT NULL) AS remote_addr,
    arg_max(province, (last_access_time, province)) FILTER (WHERE province IS NOT NULL) AS province,
    arg_max(city, (last_access_time, city)) FILTER (WHERE city IS NOT NULL) AS city,
    arg_max(district, (last_access_time, district)) FILTER (WHERE district IS NOT NULL) AS district,
    'Calandra' AS country,
    min(first_access_time) AS first_access_time, max(last_access_time) AS last_access_time,
    sum(action_count)::BIGINT AS action_count, sum(launch_used_time)::BIGINT AS launch_used_time,
    sum(launch_count)::BIGINT AS launch_count, count(*) AS session_count
  FROM ds GROUP BY ALL
)"""

VISITOR_DAILY = "WITH " + clean_cte("2026-09-01", "2026-10-15") + _SESSIONS_SAFE + _DAILY + """
SELECT product_id, company, active_user, device_id, event_date, remote_addr, province, city,
       first_access_time, last_access_time, action_count, launch_used_time, launch_count, session_count
FROM vd"""

AUDIENCE_DAILY = "WITH " + clean_cte() + _SESSIONS_SAFE + _DAILY + """
SELECT product_id, company, country, province, city, district, event_date,
       count(DISTINCT device_id) AS visitors, sum(action_count)::BIGINT AS events, sum(session_count)::BIGINT AS sessions
FROM vd GROUP BY ALL"""

_LIFETIME = """,
vl AS (
  SELECT product_id, company, active_user, device_id,
    arg_max_null(country, last_access_time) AS country, arg_max_null(province, last_access_time) AS province,
    arg_max_null(city, last_access_time) AS city, arg_max_null(district, last_access_time) AS district,
    min(first_access_time) AS first_access_time, max(last_access_time) AS last_access_time,
    sum(action_count)::BIGINT AS action_count, sum(session_count)::BIGINT AS session_count,
    count(DISTINCT event_date) AS active_days
  FROM vd GROUP BY ALL
)"""

VISITOR_LIFETIME = "WITH " + clean_cte("2026-09-01", "2026-10-15") + _SESSIONS_SAFE + _DAILY + _LIFETIME + """
SELECT product_id, company, active_user, device_id, province, first_access_time, last_access_time,
       action_count, session_count, active_days
FROM vl"""

AUDIENCE_TOTAL = "WITH " + clean_cte("2026-09-01", "2026-10-15") + _SESSIONS_SAFE + _DAILY + _LIFETIME + """
SELECT product_id, company, country, province, city, count(DISTINCT device_id) AS visitors,
       sum(action_count)::BIGINT AS events, sum(session_count)::BIGINT AS sessions
FROM vl GROUP BY ALL"""

NEW_VISITORS = "WITH " + clean_cte("2026-09-01", "2026-10-15") + _SESSIONS_SAFE + _DAILY + _LIFETIME + """
SELECT product_id, company, active_user, device_id, province, first_access_time
FROM vl WHERE DATE '1970-01-01' + CAST(floor(first_access_time / 86400000) AS INTEGER) = DATE '2026-10-15'"""

LAUNCH_METRICS = "WITH " + clean_cte() + """,
times AS (SELECT DISTINCT product_id, company, device_id, group_id, start_time FROM ce),
gaps AS (
  SELECT *, start_time - lag(start_time) OVER (PARTITION BY product_id, company, device_id, group_id ORDER BY start_time) AS gap
  FROM times
)
SELECT product_id, company, device_id, group_id,
  1 + count(*) FILTER (WHERE gap > 900000) AS launch_count,
  CAST(floor((coalesce(sum(gap) FILTER (WHERE gap <= 900000), 0) + 500) / 1000) AS BIGINT) AS launch_used_time
FROM gaps GROUP BY ALL"""

DEDUPE_EVENTS = """
SELECT group_id, action_title, start_time, id, put_date, active_user FROM (
  SELECT *, row_number() OVER (PARTITION BY group_id, action_title, start_time ORDER BY put_date, id) AS rn
  FROM action_log WHERE start_time IS NOT NULL
) WHERE rn = 1"""

FILTER_EVENTS = """
SELECT id, product_id, action_title, start_time, put_date FROM action_log
WHERE start_time IS NOT NULL AND NOT (product_id = '2102' AND action_title = 'sys_1001')"""

_CURRENT = """
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY TRY_CAST(row_timestamp AS BIGINT) DESC NULLS LAST, put_date DESC) AS rn
  FROM {table} {where}
) WHERE rn = 1 AND row_status IN ('1', '2')"""

CURRENT_STATE = "SELECT id, name, stage, grade, subject, s_state, row_timestamp FROM (" + _CURRENT.format(
    key="id", table="item_changes", where="") + ")"

CURRENT_USERS = """
WITH u AS (
  SELECT * REPLACE (
    CASE WHEN position('_' IN user_id) > 0 THEN string_split(user_id, '_')[2] ELSE user_id END AS user_id,
    CASE WHEN company = 'partner_click' THEN '2105' ELSE product_id END AS product_id)
  FROM user_changes WHERE put_date <= '20261015'
)
SELECT user_id, product_id, company, org_id, first_access_time, country, province, city, row_timestamp FROM (
""" + _CURRENT.format(key="user_id, product_id, company", table="u", where="") + ")"

FLATTEN_REGIONS = """
WITH cur AS (""" + _CURRENT.format(key="region_code", table="region_changes", where="") + """),
l1 AS (SELECT * FROM cur WHERE level = '1'),
l2 AS (SELECT c.region_code, c.level, p.region_name AS province, c.region_name AS city FROM cur c JOIN l1 p ON c.parent_code = p.region_code WHERE c.level = '2')
SELECT region_code, level, region_name AS province, '' AS city, '' AS district FROM l1
UNION ALL SELECT region_code, level, province, city, '' FROM l2
UNION ALL SELECT c.region_code, c.level, p.province, p.city, c.region_name FROM cur c JOIN l2 p ON c.parent_code = p.region_code
WHERE c.level = '3' AND c.is_leaf = '0'"""

ORDER_LINES = """
WITH h AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY app_id, app_order_id ORDER BY TRY_CAST(row_timestamp AS BIGINT) DESC NULLS LAST, put_date DESC) rn
                 FROM order_changes WHERE put_date <= '20261015') WHERE rn = 1),
l AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY app_id, app_order_id, id ORDER BY TRY_CAST(row_timestamp AS BIGINT) DESC NULLS LAST, put_date DESC) rn
                 FROM order_line_changes WHERE put_date <= '20261015') WHERE rn = 1)
SELECT l.app_id, l.app_order_id, l.id AS line_id, h.user_id, l.product_id AS item_id, h.sale_channel_id AS channel, h.s_state,
  TRY_CAST(trim(l.quantity) AS INTEGER) AS quantity,
  CAST(try_strptime(h.s_create_time, '%Y-%m-%d %H:%M:%S') AS DATE) AS create_day,
  CAST(try_strptime(h.pay_time, '%Y-%m-%d %H:%M:%S') AS DATE) AS pay_day, '01' AS grant_type
FROM l JOIN h ON l.app_id = h.app_id AND l.app_order_id = h.app_order_id"""

RESOLUTION_COUNTS = "WITH " + clean_cte() + """,
r AS (SELECT *, substr(list_filter(string_split(hardware, ','), lambda x: starts_with(x, 'dpi:'))[-1], 5) AS dpi
      FROM ce WHERE product_id IN ('2203', '2204'))
SELECT product_id, company, event_date, dpi, count(*) AS events FROM r
WHERE hardware IS NOT NULL AND dpi IS NOT NULL AND dpi <> 'null' GROUP BY ALL"""

ACTIVE_ACCOUNTS = "WITH " + clean_cte("2026-09-01", "2026-10-15") + _SESSIONS_SAFE + _DAILY + """,
w AS (SELECT * FROM (VALUES ('30d', DATE '2026-09-15', DATE '2026-10-15'), ('6m', DATE '2026-04-15', DATE '2026-10-15'),
                            ('1d', DATE '2026-10-15', DATE '2026-10-16')) t(name, lo, hi))
SELECT w.name AS "window", product_id, company, country, province, count(DISTINCT active_user) AS accounts
FROM vd JOIN w ON vd.last_access_time BETWEEN epoch_ms(w.lo::TIMESTAMP) AND epoch_ms(w.hi::TIMESTAMP)
WHERE coalesce(active_user, '') <> '' GROUP BY ALL"""

PLATFORM_CATALOG = """
WITH r AS (""" + _CURRENT.format(key="id", table="resource_changes", where="") + """),
i AS (""" + _CURRENT.format(key="id", table="item_changes", where="") + """)
SELECT r.id, r.title, r.tb_id, r.file_type, r.content_type, r.scene, r.file_size, r.file_md5, r.s_state,
       i.s_state AS item_state, i.subject, i.grade
FROM r JOIN i ON r.tb_id = i.id"""


def _kv(col: str, key: str) -> str:
    return f"substr(list_filter(string_split({col}, ','), lambda x: starts_with(x, '{key}:'))[-1], {len(key) + 2})"


GEOLOCATE_EVENTS = r"""
WITH p AS (
  SELECT id, remote_addr,
    regexp_extract(remote_addr, '\[(\d{1,3})\.(\d{1,3})\.(\d{1,3})\.(\d{1,3})', ['a', 'b', 'c', 'd']) AS q
  FROM action_log
), w AS (
  SELECT id, remote_addr,
    CASE WHEN q.a <> '' AND TRY_CAST(q.a AS BIGINT) <= 255 AND TRY_CAST(q.b AS BIGINT) <= 255
              AND TRY_CAST(q.c AS BIGINT) <= 255 AND TRY_CAST(q.d AS BIGINT) <= 255
         THEN TRY_CAST(q.a AS BIGINT) * 16777216 + TRY_CAST(q.b AS BIGINT) * 65536 + TRY_CAST(q.c AS BIGINT) * 256 + TRY_CAST(q.d AS BIGINT)
    END AS ip
  FROM p
)
SELECT w.id, w.remote_addr, w.ip, g.country, g.province, g.city, g.district
FROM w LEFT JOIN ip_ranges g ON w.ip BETWEEN g.start_ip AND g.end_ip"""

RESOLVE_DEVICE = f"""
SELECT id,
  CASE
    WHEN position('Windows' IN os) > 0 THEN coalesce({_kv('hardware', 'deviceId')}, string_split(hardware, ',')[7])
    WHEN TRY_CAST(log_version AS DOUBLE) > 1 THEN CASE WHEN coalesce({_kv('os', 'deviceId')}, '') <> '' THEN {_kv('os', 'deviceId')} ELSE group_id END
    ELSE CASE
      WHEN length(regexp_extract(os, 'DeviceId\\(IMEI\\):(\\d+)', 1)) > 0 THEN regexp_extract(os, 'DeviceId\\(IMEI\\):(\\d+)', 1)
      WHEN length(group_id) <> 13 THEN group_id ELSE '' END
  END AS device_id,
  CASE WHEN position('Windows' IN os) > 0 OR TRY_CAST(log_version AS DOUBLE) > 1 THEN os END AS os_clean,
  CASE WHEN position('Windows' IN os) > 0 OR TRY_CAST(log_version AS DOUBLE) > 1 THEN hardware END AS hardware_clean
FROM action_log"""

REMAP_CODES = """
WITH c AS (SELECT raw, min(canonical) AS canonical FROM code_aliases WHERE kind = 'company' GROUP BY raw),
     t AS (SELECT raw, min(canonical) AS canonical FROM code_aliases WHERE kind = 'tbid' GROUP BY raw)
SELECT a.id, coalesce(c.canonical, a.company) AS company_out,
  CASE WHEN coalesce(c.canonical, a.company) = 'partner_click' THEN '2105' ELSE a.product_id END AS product_out,
  coalesce(t.canonical, a.passive_obj) AS item_out
FROM action_log a LEFT JOIN c ON c.raw = a.company LEFT JOIN t ON t.raw = a.passive_obj"""

PROFILE_CLIENTS = f"""
WITH b AS (SELECT raw, min(canonical) AS canonical FROM code_aliases WHERE kind = 'brand' GROUP BY raw),
     n AS (SELECT raw, min(canonical) AS canonical FROM code_aliases WHERE kind = 'connect' GROUP BY raw),
     e AS (
  SELECT id, {_kv('hardware', 'dpi')} AS dpi, {_kv('hardware', 'm-type')} AS mtype, {_kv('os', 'os')} AS osn,
    upper({_kv('os', 'c-type')}) AS ct, upper({_kv('os', 'net-type')}) AS net, {_kv('os', 'c-net-type')} AS cnet
  FROM action_log WHERE log_version = '2')
SELECT e.id, upper(dpi) AS dpi, upper(mtype) AS model, upper(coalesce(b.canonical, mtype)) AS brand,
  CASE WHEN position('iOS' IN osn) > 0 OR position('iPhone' IN osn) > 0 THEN 'IOS'
       WHEN position('Windows' IN osn) > 0 THEN upper(CASE WHEN regexp_extract(osn, '^(.*?\\d+\\.\\d+)', 1) <> '' THEN regexp_extract(osn, '^(.*?\\d+\\.\\d+)', 1) ELSE osn END)
       ELSE 'ANDROID' END AS os_family,
  CASE WHEN position('SKYLINK' IN ct) > 0 THEN 'SKYLINK' WHEN position('TELLUS' IN ct) > 0 OR position('TLS' IN ct) > 0 THEN 'TELLUS'
       WHEN position('ORBIT' IN ct) > 0 THEN 'ORBIT' ELSE ct END AS carrier,
  CASE WHEN coalesce(net, '') <> '' THEN net WHEN coalesce(upper(coalesce(n.canonical, cnet)), '') <> '' THEN upper(coalesce(n.canonical, cnet)) END AS network
FROM e LEFT JOIN b ON b.raw = e.mtype LEFT JOIN n ON n.raw = e.cnet"""

_READING = """,
rd AS (
  SELECT ce.*, CASE WHEN starts_with(passive_obj, '[Id:{') THEN split_part(substr(passive_obj, 6), '}', 1)
    WHEN position(',' IN passive_obj) > 0 THEN split_part(passive_obj, ',', 2)
    WHEN starts_with(passive_obj, '{') THEN substr(passive_obj, 2, 13) ELSE passive_obj END AS raw_item
  FROM ce WHERE action_title IN ('bo1001', 'bo1002', 'lv2001', 'lv2002', 'rv3001', 'rv3002')
),
ri AS (
  SELECT rd.*, coalesce(a.canonical, raw_item) AS item_id,
    CASE WHEN action_title IN ('bo1001', 'bo1002') THEN 'bo1001' WHEN action_title IN ('lv2001', 'lv2002') THEN 'lv2001' ELSE 'rv3001' END AS family,
    CASE WHEN action_title IN ('bo1001', 'lv2001', 'rv3001') THEN 0 ELSE 1 END AS kind
  FROM rd LEFT JOIN (SELECT raw, min(canonical) AS canonical FROM code_aliases WHERE kind = 'tbid' GROUP BY raw) a ON a.raw = rd.raw_item
)"""

DWELL_TIME = "WITH " + clean_cte() + _READING + """,
seq AS (
  SELECT *, lead(kind) OVER w AS nk, lead(start_time) OVER w AS nt FROM ri
  WINDOW w AS (PARTITION BY group_id, device_id, item_id, family ORDER BY start_time, kind)
),
g AS (
  SELECT group_id, device_id, item_id, family,
    coalesce(sum(nt - start_time) FILTER (WHERE kind = 0 AND nk = 1), 0)::BIGINT AS dwell_ms,
    count(*) FILTER (WHERE kind = 0 AND nk = 1) AS pairs, count(*) FILTER (WHERE kind = 0) AS opens
  FROM seq GROUP BY ALL
)
SELECT *, CASE WHEN pairs > 0 THEN dwell_ms / pairs ELSE 0.0 END AS mean_ms FROM g"""

_ITEM_SESSIONS_BODY = _READING + """,
cur AS (""" + _CURRENT.format(key="id", table="item_changes", where="") + """),
rs AS (
  SELECT ri.* FROM ri JOIN cur ON cur.id = ri.item_id
  WHERE coalesce(group_id, '') <> '' AND country = 'Calandra' AND cur.stage IS NOT NULL AND cur.stage <> '92'
),
seq AS (
  SELECT *, lead(kind) OVER w AS nk, lead(start_time) OVER w AS nt FROM rs
  WINDOW w AS (PARTITION BY product_id, company, province, city, device_id, group_id, item_id, family, event_date ORDER BY start_time, kind)
),
g AS (
  SELECT product_id, company, province, city, device_id, group_id, item_id, family, event_date,
    coalesce(sum(nt - start_time) FILTER (WHERE kind = 0 AND nk = 1), 0)::BIGINT AS dwell_ms,
    count(*) FILTER (WHERE kind = 0 AND nk = 1) AS pairs, count(*) FILTER (WHERE kind = 0) AS opens,
    count(*) AS events, max(active_user) AS active_user, min(start_time) AS first_time, max(start_time) AS last_time
  FROM seq GROUP BY ALL
),
isess AS (
  SELECT product_id, company, province, city, device_id, group_id, item_id, family, event_date, dwell_ms,
    CASE WHEN pairs > 0 THEN dwell_ms / pairs ELSE 0.0 END AS mean_ms, opens, events, active_user, first_time, last_time
  FROM g
)"""

ITEM_SESSIONS = "WITH " + clean_cte() + _ITEM_SESSIONS_BODY + """
SELECT * FROM isess"""


ITEM_DOWNLOADS = "WITH " + clean_cte() + """,
d AS (
  SELECT *, CASE WHEN starts_with(passive_obj, '[Id:{') THEN split_part(substr(passive_obj, 6), '}', 1)
    WHEN position(',' IN passive_obj) > 0 THEN split_part(passive_obj, ',', 2)
    WHEN starts_with(passive_obj, '{') THEN substr(passive_obj, 2, 13) ELSE passive_obj END AS item
  FROM ce WHERE action_title IN ('dl5001', 'dl5002')
)
SELECT product_id, company, province, city, item, event_date, count(*) AS downloads,
  count(DISTINCT active_user) FILTER (WHERE coalesce(active_user, '') <> '') AS users
FROM d GROUP BY ALL"""

BROWSER_COUNTS = "WITH " + clean_cte() + f""",
b AS (SELECT *, regexp_replace({_kv('soft', 'b-type')}, '\\..*_', '_') AS browser FROM ce
      WHERE product_id IN ('2203', '2204') AND soft IS NOT NULL AND soft NOT IN ('', 'null'))
SELECT product_id, company, event_date, browser, count(*) AS events FROM b WHERE browser IS NOT NULL GROUP BY ALL"""

VISIT_DEPTH = "WITH " + clean_cte() + _SESSIONS_SAFE + """
SELECT product_id, company, province, city,
  CASE WHEN action_count <= 2 THEN 'A' WHEN action_count <= 5 THEN 'B' WHEN action_count <= 9 THEN 'C'
       WHEN action_count <= 15 THEN 'D' ELSE 'E' END AS band, count(*) AS sessions
FROM ds WHERE product_id IN ('2203', '2204') GROUP BY ALL"""

VISIT_FREQUENCY = "WITH " + clean_cte() + _SESSIONS_SAFE + """,
v AS (SELECT product_id, company, province, city, CASE WHEN coalesce(active_user, '') <> '' THEN active_user ELSE device_id END AS visitor, count(*) AS n
      FROM ds WHERE product_id IN ('2203', '2204') GROUP BY ALL)
SELECT product_id, company, province, city,
  CASE WHEN n = 1 THEN 'A' WHEN n = 2 THEN 'B' WHEN n = 3 THEN 'C' WHEN n = 4 THEN 'D' ELSE 'E' END AS band, count(*) AS visitors
FROM v GROUP BY ALL"""

AUDIENCE_SINCE = "WITH " + clean_cte("2026-09-01", "2026-10-15") + _SESSIONS_SAFE + _DAILY + _LIFETIME + """
SELECT product_id, company, country, province, city, count(DISTINCT device_id) AS visitors,
       sum(action_count)::BIGINT AS events, sum(session_count)::BIGINT AS sessions
FROM vl WHERE last_access_time > epoch_ms(TIMESTAMP '2026-04-18 00:00:00') GROUP BY ALL"""

AUDIENCE_NEW = "WITH " + clean_cte("2026-09-01", "2026-10-15") + _SESSIONS_SAFE + _DAILY + _LIFETIME + """
SELECT product_id, company, country, province, city, count(DISTINCT device_id) AS visitors,
       sum(action_count)::BIGINT AS events, sum(session_count)::BIGINT AS sessions
FROM vl WHERE DATE '1970-01-01' + CAST(floor(first_access_time / 86400000) AS INTEGER) = DATE '2026-10-15' GROUP BY ALL"""

PERIOD_AUDIENCE = "WITH " + clean_cte("2026-09-01", "2026-10-15") + _SESSIONS_SAFE + _DAILY + _LIFETIME + """,
p AS (SELECT * FROM (VALUES ('week', DATE '2026-10-05', DATE '2026-10-12'), ('month', DATE '2026-09-01', DATE '2026-10-01')) t(period_type, lo, hi)),
act AS (
  SELECT p.period_type, p.lo AS period_start, product_id, company, country, province, count(DISTINCT device_id) AS active,
    count(DISTINCT device_id) FILTER (WHERE coalesce(active_user, '') <> '') AS signed_in
  FROM vd JOIN p ON vd.event_date >= p.lo AND vd.event_date < p.hi GROUP BY ALL
),
nw AS (
  SELECT p.period_type, p.lo AS period_start, product_id, company, country, province, count(DISTINCT device_id) AS new
  FROM vl JOIN p ON vl.first_access_time >= epoch_ms(p.lo::TIMESTAMP) AND vl.first_access_time < epoch_ms(p.hi::TIMESTAMP) GROUP BY ALL
)
SELECT coalesce(a.period_type, n.period_type), coalesce(a.period_start, n.period_start), coalesce(a.product_id, n.product_id),
  coalesce(a.company, n.company), coalesce(a.country, n.country), coalesce(a.province, n.province),
  coalesce(a.active, 0), coalesce(n.new, 0), coalesce(a.signed_in, 0)
FROM act a FULL JOIN nw n ON a.period_type = n.period_type AND a.product_id IS NOT DISTINCT FROM n.product_id
  AND a.company IS NOT DISTINCT FROM n.company AND a.country IS NOT DISTINCT FROM n.country AND a.province IS NOT DISTINCT FROM n.province"""

LIBRARY_CATALOG = """
WITH r AS (""" + _CURRENT.format(key="rid", table="library_resources", where="") + """),
f AS (""" + _CURRENT.format(key="file_md5", table="library_files", where="") + """),
ch AS (SELECT raw, min(canonical) AS canonical FROM code_aliases WHERE kind = 'chapter' GROUP BY raw),
p AS (SELECT r.*, f.file_size, f.file_extension, unnest(string_split(r.tid1_path, '|')) AS path FROM r JOIN f ON r.file_md5 = f.file_md5),
l AS (SELECT DISTINCT ON (rid, leaf) *, string_split(path, ',')[-1] AS leaf FROM p WHERE path <> '')
SELECT rid, leaf, coalesce(ch.canonical, '') AS item_id, file_md5, file_size, file_extension, r_ext, cid3, create_time, publish_time, r_status
FROM l LEFT JOIN ch ON ch.raw = l.leaf"""

PUBLISHED_ITEMS = """
SELECT id, trim(name) AS name, stage, grade, subject, volume, year, publisher FROM (""" + _CURRENT.format(
    key="id", table="item_changes", where="") + ") WHERE s_state = '110'"

ASSIGN_EVENT_DATE = """
SELECT id, put_date, CAST(try_strptime(put_date, '%Y%m%d') AS DATE) AS load_date,
  DATE '1970-01-01' + CAST(floor(start_time / 86400000) AS INTEGER) AS event_date, start_time
FROM action_log
WHERE start_time IS NOT NULL
  AND date_diff('day', DATE '1970-01-01' + CAST(floor(start_time / 86400000) AS INTEGER), CAST(try_strptime(put_date, '%Y%m%d') AS DATE)) BETWEEN 0 AND 1"""

ACTION_TREND = "WITH " + clean_cte("2026-09-01", "2026-10-31") + """
SELECT CASE WHEN action_title IN ('dl5001', 'dl5002') THEN 'download' ELSE 'resource' END AS action_set, product_id, event_date,
  count(*) AS events, count(DISTINCT device_id) AS devices
FROM ce WHERE action_title IN ('dl5001', 'dl5002', 'rs6001', 'rs6002', 'rs6003', 'rs6004') GROUP BY ALL"""


_USER_AREA = """,
cu AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, product_id, company ORDER BY TRY_CAST(row_timestamp AS BIGINT) DESC NULLS LAST, put_date DESC) AS rn
    FROM (SELECT * REPLACE (
            CASE WHEN position('_' IN user_id) > 0 THEN string_split(user_id, '_')[2] ELSE user_id END AS user_id,
            CASE WHEN company = 'partner_click' THEN '2105' ELSE product_id END AS product_id)
          FROM user_changes WHERE put_date <= '20261015')
  ) WHERE rn = 1 AND row_status IN ('1', '2')
),
rcur AS (""" + _CURRENT.format(key="region_code", table="region_changes", where="") + """),
r1 AS (SELECT * FROM rcur WHERE level = '1'),
r2 AS (SELECT c.region_code, p.region_name AS province, c.region_name AS city FROM rcur c JOIN r1 p ON c.parent_code = p.region_code WHERE c.level = '2'),
fr AS (
  SELECT region_code, region_name AS province, '' AS city, '' AS district FROM r1
  UNION ALL SELECT region_code, province, city, '' FROM r2
  UNION ALL SELECT c.region_code, p.province, p.city, c.region_name FROM rcur c JOIN r2 p ON c.parent_code = p.region_code WHERE c.level = '3' AND c.is_leaf = '0'
),
ocur AS (""" + _CURRENT.format(key="id", table="org_changes", where="") + """),
od AS (SELECT o.id, o.name, 'Calandra' AS country, fr.province, fr.city, fr.district FROM ocur o JOIN fr ON o.region_code = fr.region_code),
ua AS (
  SELECT vl.product_id, vl.company, vl.active_user, vl.device_id,
    coalesce(od.country, vl.country) AS country, coalesce(od.province, vl.province) AS province,
    coalesce(od.city, vl.city) AS city, coalesce(od.district, vl.district) AS district, od.name AS org_name
  FROM vl
  LEFT JOIN cu ON cu.user_id = vl.active_user AND cu.product_id = vl.product_id AND cu.company = vl.company
  LEFT JOIN od ON od.id = cu.org_id
  WHERE vl.country = 'Calandra' AND coalesce(vl.active_user, '') <> ''
),
da AS (
  SELECT active_user, product_id, country, province, city, n AS "rows" FROM (
    SELECT *, row_number() OVER (PARTITION BY active_user, product_id
                                 ORDER BY n DESC, province ASC NULLS LAST, city ASC NULLS LAST, country ASC NULLS LAST) AS rk
    FROM (SELECT active_user, product_id, country, province, city, count(*) AS n FROM ua GROUP BY ALL)
  ) WHERE rk = 1
)"""

_VISITOR_CHAIN = "WITH " + clean_cte("2026-09-01", "2026-10-15") + _SESSIONS_SAFE + _DAILY + _LIFETIME + _USER_AREA

USER_AREA = _VISITOR_CHAIN + """
SELECT * FROM ua"""

DOMINANT_AREA = _VISITOR_CHAIN + """
SELECT * FROM da"""

SALES_FACT = _VISITOR_CHAIN + """,
ol AS (""" + ORDER_LINES + """),
icur AS (""" + _CURRENT.format(key="id", table="item_changes", where="") + """)
SELECT ol.app_id, ol.app_order_id, ol.line_id, ol.user_id, da.country, da.province, icur.subject,
  CASE WHEN icur.grade = '36' THEN '26' ELSE icur.grade END AS grade
FROM ol LEFT JOIN da ON da.active_user = ol.user_id AND da.product_id = ol.app_id
LEFT JOIN icur ON icur.id = ol.item_id"""

_FACT = """,
ol AS (""" + ORDER_LINES + """),
icur AS (""" + _CURRENT.format(key="id", table="item_changes", where="") + """),
sf AS (
  SELECT ol.*, da.country, da.province, icur.subject, CASE WHEN icur.grade = '36' THEN '26' ELSE icur.grade END AS grade,
    strftime(ol.pay_day, '%Y-%m') AS pay_month
  FROM ol LEFT JOIN da ON da.active_user = ol.user_id AND da.product_id = ol.app_id
  LEFT JOIN icur ON icur.id = ol.item_id
)"""

SALES_DAILY = _VISITOR_CHAIN + _FACT + """
SELECT app_id, channel, country, province, count(DISTINCT user_id) AS buyers, sum(quantity)::BIGINT AS quantity
FROM sf WHERE pay_day = DATE '2026-10-15' GROUP BY ALL"""

CUMULATIVE_BUYERS = _VISITOR_CHAIN + _FACT + """
SELECT app_id, channel, coalesce(country, '') AS country, coalesce(province, '') AS province, count(DISTINCT user_id) AS buyers
FROM sf WHERE create_day <= DATE '2026-10-15' GROUP BY ALL"""

TRACKING_COVERAGE = _VISITOR_CHAIN + _FACT + """,
seen AS (SELECT DISTINCT active_user, product_id FROM ua)
SELECT app_id, strftime(pay_day, '%Y-%m') AS pay_month, count(DISTINCT user_id) AS buyers,
  count(DISTINCT user_id) FILTER (WHERE seen.active_user IS NOT NULL) AS tracked
FROM ol LEFT JOIN seen ON seen.active_user = ol.user_id AND seen.product_id = ol.app_id
WHERE pay_day IS NOT NULL GROUP BY ALL"""

REGISTERED_TOTAL = _VISITOR_CHAIN + """,
j AS (
  SELECT cu.user_id, cu.product_id, cu.company, a.country, a.province
  FROM cu LEFT JOIN (SELECT DISTINCT active_user, product_id, company, country, province FROM ua) a
    ON a.active_user = cu.user_id AND a.product_id = cu.product_id AND a.company = cu.company
)
SELECT product_id, company, country, province, count(DISTINCT user_id) AS users, 0 AS gid FROM j GROUP BY ALL
UNION ALL
SELECT product_id, company, NULL, NULL, count(DISTINCT user_id), 3 FROM j GROUP BY product_id, company"""

ITEM_DAILY = """
WITH isess AS (""" + ITEM_SESSIONS + """)
SELECT product_id, company, province, city, item_id, family, event_date, sum(dwell_ms)::BIGINT AS dwell_ms,
  sum(opens)::BIGINT AS opens, sum(events)::BIGINT AS events,
  CASE WHEN sum(opens) > 0 THEN sum(dwell_ms) / sum(opens) ELSE 0.0 END AS mean_ms, count(DISTINCT active_user) AS users
FROM isess WHERE coalesce(active_user, '') <> '' GROUP BY ALL"""

UNIQUE_IPS = "WITH " + clean_cte() + _SESSIONS_SAFE + _DAILY + """
SELECT product_id, company, province, city, count(DISTINCT remote_addr) AS addresses
FROM vd WHERE product_id IN ('2203', '2204') GROUP BY ALL"""

TRAFFIC_RATIOS = "WITH " + clean_cte() + _SESSIONS_SAFE + _DAILY + """,
ad AS (
  SELECT product_id, company, country, province, city, district, count(DISTINCT device_id) AS v,
    sum(action_count) AS e, sum(session_count) AS s
  FROM vd WHERE product_id IN ('2203', '2204') GROUP BY ALL
),
g AS (SELECT product_id, company, province, city, sum(v) AS v, sum(e) AS e, sum(s) AS s FROM ad GROUP BY ALL)
SELECT product_id, company, province, city,
  CASE WHEN v > 0 THEN CAST(floor(s * 1.0 / v + 0.5) AS BIGINT) END AS sessions_per_visitor,
  CASE WHEN v > 0 THEN CAST(floor(e * 1.0 / v + 0.5) AS BIGINT) END AS events_per_visitor,
  CASE WHEN s > 0 THEN CAST(floor(e * 1.0 / s + 0.5) AS BIGINT) END AS events_per_session
FROM g"""

_ACTIVITY = """,
act AS (
  SELECT 'day' AS grain, event_date AS period, product_id, active_user, device_id, country, province, city, district, count(*) AS events
  FROM ce GROUP BY ALL
  UNION ALL
  SELECT 'month', CAST(date_trunc('month', event_date) AS DATE), product_id, active_user, device_id, country, province, city, district, count(*)
  FROM ce GROUP BY ALL
)"""

ACTIVITY_COUNTS = "WITH " + clean_cte("2026-09-01", "2026-10-31") + _ACTIVITY + """
SELECT * FROM act"""

VISITOR_GEOGRAPHY = "WITH " + clean_cte("2026-09-01", "2026-10-31") + _ACTIVITY + """
SELECT grain, period, product_id, country, province, city, district, count(*) AS "rows"
FROM act WHERE country = 'Calandra' AND coalesce(product_id, '') <> '' GROUP BY ALL"""

_NUM_BYTES = "CASE WHEN regexp_full_match(trim(file_size), '\\d+') THEN CAST(trim(file_size) AS BIGINT) ELSE 0 END"

LIBRARY_INVENTORY = """
WITH lc AS (""" + LIBRARY_CATALOG + """)
SELECT item_id, r_status, cid3, r_ext, CAST(try_strptime(create_time, '%Y-%m-%d %H:%M:%S') AS DATE) AS created,
  CAST(try_strptime(publish_time, '%Y-%m-%d %H:%M:%S') AS DATE) AS published, count(*) AS files,
  sum(""" + _NUM_BYTES + """)::BIGINT AS bytes
FROM lc WHERE item_id <> '' GROUP BY ALL"""

INVENTORY_SUMMARY = """
WITH pc AS (""" + PLATFORM_CATALOG + """),
i AS (""" + _CURRENT.format(key="id", table="item_changes", where="") + """)
SELECT pc.subject, pc.grade, trim(i.name) AS item_name, count(*) AS files, sum(""" + _NUM_BYTES + """)::BIGINT AS bytes
FROM pc JOIN i ON pc.tb_id = i.id
WHERE coalesce(pc.subject, '') <> '' AND coalesce(pc.grade, '') <> '' AND coalesce(trim(i.name), '') <> ''
GROUP BY ALL"""

PLATFORM_INVENTORY = """
WITH pc AS (""" + PLATFORM_CATALOG + """),
lc AS (""" + LIBRARY_CATALOG + """),
lib AS (SELECT file_md5, arg_min(create_time, rid) AS ct FROM lc GROUP BY file_md5),
j AS (
  SELECT pc.*, lib.file_md5 AS lmd5, CAST(try_strptime(lib.ct, '%Y-%m-%d %H:%M:%S') AS DATE) AS lday
  FROM pc LEFT JOIN lib ON pc.file_md5 = lib.file_md5
),
o AS (
  SELECT *, CASE WHEN lmd5 IS NOT NULL AND lday >= DATE '2026-01-01' THEN 'library' ELSE 'native' END AS origin,
    CASE WHEN lmd5 IS NOT NULL AND lday >= DATE '2026-01-01' THEN lday END AS lib_day
  FROM j
)
SELECT tb_id, item_state, grade, subject, file_type, content_type, scene, s_state, origin, lib_day, count(*) AS files,
  sum(""" + _NUM_BYTES + """)::BIGINT AS bytes
FROM o GROUP BY ALL"""

NEW_REGISTRATIONS = _VISITOR_CHAIN + """,
reg AS (
  SELECT cu.user_id, cu.product_id, cu.company, da.country, da.province
  FROM cu LEFT JOIN da ON da.active_user = cu.user_id AND da.product_id = cu.product_id
  WHERE regexp_full_match(cu.first_access_time, '-?[0-9]+')
    AND DATE '1970-01-01' + CAST(floor(CAST(cu.first_access_time AS BIGINT) / 86400000) AS INTEGER) = DATE '2026-10-15'
)
SELECT product_id, company, country, province, count(DISTINCT user_id) AS registrations,
  GROUPING(product_id, company, country, province) AS gid, '2026-W42' AS iso_week, '2026-10' AS month
FROM reg
GROUP BY GROUPING SETS ((product_id), (product_id, company), (product_id, country, province), (product_id, company, country, province))"""

_USER_DAILY = """,
iud AS (
  SELECT product_id, company, province, city, active_user, item_id, family, event_date, sum(dwell_ms)::BIGINT AS dwell_ms,
    sum(opens)::BIGINT AS opens, sum(events)::BIGINT AS events, max(device_id) AS device_id
  FROM isess WHERE coalesce(active_user, '') <> '' GROUP BY ALL
),
iul AS (
  SELECT product_id, company, province, city, active_user, item_id, family, sum(dwell_ms)::BIGINT AS dwell_ms,
    sum(opens)::BIGINT AS opens, sum(events)::BIGINT AS events,
    CASE WHEN sum(opens) > 0 THEN sum(dwell_ms) / sum(opens) ELSE 0.0 END AS mean_ms, min(event_date) AS first_day
  FROM iud GROUP BY ALL
)"""

ITEM_USER_DAILY = "WITH " + clean_cte() + _ITEM_SESSIONS_BODY + _USER_DAILY + """
SELECT * FROM iud"""

_ITEM_HISTORY = "WITH " + clean_cte("2026-09-01", "2026-10-15") + _ITEM_SESSIONS_BODY + _USER_DAILY

ITEM_USER_LIFETIME = _ITEM_HISTORY + """
SELECT * FROM iul"""

RELATED_ITEMS = _ITEM_HISTORY + """,
reads AS (SELECT DISTINCT item_id, active_user FROM iul WHERE lower(active_user) <> 'null'),
readers AS (SELECT item_id, count(*) AS n FROM reads GROUP BY 1),
pairs AS (
  SELECT a.item_id, b.item_id AS related_item, count(*) AS common
  FROM reads a JOIN reads b USING (active_user) WHERE a.item_id <> b.item_id GROUP BY 1, 2
),
scored AS (
  SELECT p.*, round(common / sqrt(x.n::DOUBLE * y.n), 6) AS score
  FROM pairs p JOIN readers x ON x.item_id = p.item_id JOIN readers y ON y.item_id = p.related_item
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, related_item) AS rank, related_item, common, score
FROM scored QUALIFY rank <= 10"""

NEW_ITEM_USERS = _ITEM_HISTORY + """
SELECT product_id, active_user, item_id, family, city, first_day FROM iul WHERE first_day = DATE '2026-10-15'"""

ITEM_USAGE_BY_AREA = _ITEM_HISTORY + """
SELECT product_id, company, province, sum(dwell_ms)::BIGINT AS dwell_ms, sum(opens)::BIGINT AS opens,
  sum(events)::BIGINT AS events, count(DISTINCT active_user) AS users, GROUPING(product_id, company, province) AS gid
FROM iul GROUP BY GROUPING SETS ((product_id, company, province), (product_id, company), (product_id, province), (product_id))"""

ITEM_USAGE_TREND = _ITEM_HISTORY + """,
idy AS (
  SELECT product_id, company, province, city, item_id, family, event_date, sum(dwell_ms) AS dwell_ms, sum(opens) AS opens,
    sum(events) AS events, count(DISTINCT active_user) AS users
  FROM isess WHERE coalesce(active_user, '') <> '' GROUP BY ALL
)
SELECT product_id, company, event_date, sum(dwell_ms)::BIGINT AS dwell_ms, sum(opens)::BIGINT AS opens, sum(events)::BIGINT AS events,
  CASE WHEN sum(opens) > 0 THEN CAST(round(sum(dwell_ms) / sum(opens)) AS BIGINT) ELSE 0 END AS mean_ms,
  sum(users)::BIGINT AS user_item_count
FROM idy GROUP BY ALL"""

CLEAN_EVENTS_BACKFILL_MONTH = "WITH " + _CLEAN.replace(
    "date_diff('day', event_date, CAST(try_strptime(put_date, '%Y%m%d') AS DATE)) BETWEEN 0 AND 2",
    "put_date BETWEEN '20261001' AND '20261031'",
).format(first="2026-10-01", last="2026-10-31") + """
SELECT id, event_date, start_time, group_id, action_title, product_id, company, device_id, active_user,
       country, province, city, district
FROM ce"""

ACCOUNT_SESSIONS = "WITH " + clean_cte() + r""",
sess_in AS (
  SELECT * FROM ce
  WHERE country = 'Calandra' AND coalesce(product_id, '') <> '' AND coalesce(active_user, '') <> ''
    AND NOT starts_with(action_title, 'sys_4')
),
times AS (SELECT DISTINCT product_id, company, active_user, group_id, event_date, start_time FROM sess_in),
gaps AS (
  SELECT *, start_time - lag(start_time) OVER (PARTITION BY product_id, company, active_user, group_id, event_date ORDER BY start_time) AS gap
  FROM times
),
launch AS (
  SELECT product_id, company, active_user, group_id, event_date,
    1 + count(*) FILTER (WHERE gap > 900000) AS launch_count,
    CAST(floor((coalesce(sum(gap) FILTER (WHERE gap <= 900000), 0) + 500) / 1000) AS BIGINT) AS launch_used_time
  FROM gaps GROUP BY ALL
),
agg AS (
  SELECT product_id, company, active_user, group_id, event_date, max(device_id) AS device_id,
    arg_max(province, (start_time, province)) FILTER (WHERE province IS NOT NULL) AS province, count(*) AS action_count
  FROM sess_in GROUP BY ALL
)
SELECT a.product_id, a.company, a.active_user, a.group_id, a.event_date, a.device_id, a.province, a.action_count,
  l.launch_count, l.launch_used_time
FROM agg a JOIN launch l ON a.product_id IS NOT DISTINCT FROM l.product_id AND a.company IS NOT DISTINCT FROM l.company
  AND a.active_user = l.active_user AND a.group_id IS NOT DISTINCT FROM l.group_id AND a.event_date = l.event_date"""

RESOURCE_USAGE_DAILY = "WITH " + clean_cte() + """,
pc AS (""" + PLATFORM_CATALOG + """)
SELECT ce.product_id, ce.company, ce.province, ce.city, ce.active_user, pc.id, ce.event_date, count(*) AS events,
  max(ce.device_id) AS device_id, max(pc.title) AS title, max(pc.tb_id) AS tb_id, max(pc.subject) AS subject, max(pc.grade) AS grade
FROM ce JOIN pc ON ce.passive_obj = pc.id
WHERE ce.action_title IN ('rs6001', 'rs6002', 'rs6003', 'rs6004') AND ce.country = 'Calandra'
GROUP BY ce.product_id, ce.company, ce.province, ce.city, ce.active_user, pc.id, ce.event_date"""

ENGAGEMENT_SUMMARY = "WITH " + clean_cte() + _SESSIONS_SAFE + """,
dev AS (
  SELECT product_id, company, province, device_id, sum(launch_count) AS launches, sum(launch_used_time) AS seconds,
    CASE WHEN bool_or(coalesce(active_user, '') <> '') THEN 'member' ELSE 'guest' END AS member_type
  FROM ds WHERE device_id NOT IN ('', 'null') GROUP BY ALL
),
g AS (
  SELECT product_id, member_type, company, province, GROUPING(product_id, member_type, company, province) AS gid,
    sum(launches)::BIGINT AS launches, count(DISTINCT device_id) AS devices, sum(seconds)::BIGINT AS seconds
  FROM dev GROUP BY GROUPING SETS ((product_id, member_type, company, province), (product_id, member_type, company),
                                   (product_id, member_type, province), (product_id, member_type))
)
SELECT *, round(launches / devices, 2) AS per_device_launches, round(seconds / devices, 2) AS per_device_seconds,
  CASE WHEN launches > 0 THEN round(seconds / launches, 2) END AS per_launch_seconds, '2026-W42' AS iso_week
FROM g"""

CLIENT_COMBINATIONS = "WITH " + clean_cte() + """,
pr AS (""" + PROFILE_CLIENTS.replace("FROM action_log WHERE log_version = '2'", "FROM ce WHERE log_version = '2'").replace(
    "SELECT id, " + _kv('hardware', 'dpi'), "SELECT id, product_id, province, event_date, " + _kv('hardware', 'dpi')).replace(
    "SELECT e.id, upper(dpi)", "SELECT e.id, e.product_id, e.province, e.event_date, upper(dpi)") + """)
SELECT product_id, province, event_date, os_family, dpi, model, carrier, network, count(*) AS events FROM pr GROUP BY ALL"""

PURCHASE_CONVERSION = """
WITH u AS (""" + CURRENT_USERS + """),
reg AS (
  SELECT user_id, product_id, DATE '1970-01-01' + CAST(floor(TRY_CAST(first_access_time AS BIGINT) / 86400000) AS INTEGER) AS reg_day
  FROM u WHERE regexp_full_match(first_access_time, '-?[0-9]+')
),
w AS (SELECT * FROM (VALUES (1), (7), (30)) t(window_days)),
r AS (SELECT w.window_days, reg.* FROM reg JOIN w ON reg.reg_day BETWEEN DATE '2026-10-15' - (w.window_days - 1) AND DATE '2026-10-15'),
o AS (
  SELECT DISTINCT w.window_days, user_id FROM order_changes JOIN w
    ON CAST(try_strptime(put_date, '%Y%m%d') AS DATE) BETWEEN DATE '2026-10-15' - (w.window_days - 1) AND DATE '2026-10-15'
)
SELECT r.window_days::INTEGER AS window_days, r.product_id, count(DISTINCT r.user_id) AS registrants,
  count(DISTINCT r.user_id) FILTER (WHERE o.user_id IS NOT NULL) AS buyers,
  CAST(round(100.0 * count(DISTINCT r.user_id) FILTER (WHERE o.user_id IS NOT NULL) / count(DISTINCT r.user_id), 2) AS DECIMAL(10, 2)) AS pct
FROM r LEFT JOIN o ON o.window_days = r.window_days AND o.user_id = r.user_id GROUP BY ALL"""

BUYER_COUNTS = _VISITOR_CHAIN + _FACT + """
SELECT app_id, channel, '' AS dim, '' AS value, count(DISTINCT user_id) AS buyers FROM sf GROUP BY ALL
UNION ALL SELECT app_id, channel, 'subject', subject, count(DISTINCT user_id) FROM sf GROUP BY ALL
UNION ALL SELECT app_id, channel, 'grade', grade, count(DISTINCT user_id) FROM sf GROUP BY ALL
UNION ALL SELECT app_id, channel, 'pay_month', pay_month, count(DISTINCT user_id) FROM sf GROUP BY ALL"""

SALES_BY_ITEM = _VISITOR_CHAIN + _FACT + """
SELECT app_id, channel, item_id, grant_type, NULL AS pay_month, count(DISTINCT user_id) AS buyers, sum(quantity)::BIGINT AS quantity
FROM sf GROUP BY app_id, channel, item_id, grant_type
UNION ALL
SELECT app_id, channel, item_id, NULL, pay_month, count(DISTINCT user_id), sum(quantity)::BIGINT FROM sf GROUP BY app_id, channel, item_id, pay_month"""

SALES_BY_AREA = _VISITOR_CHAIN + _FACT + """
SELECT app_id, channel, country, province, subject, grade, pay_month, count(DISTINCT user_id) AS buyers, sum(quantity)::BIGINT AS quantity,
  GROUPING(app_id, channel, country, province, subject, grade, pay_month) AS gid
FROM sf WHERE province IS NOT NULL
GROUP BY GROUPING SETS ((app_id, channel, country, province), (app_id, channel, country, province, subject, grade),
  (app_id, channel, country, province, pay_month), (app_id, channel, country, province, subject, grade, pay_month))"""

EVENT_VOLUME = "WITH " + clean_cte("2026-09-01", "2026-10-31") + """,
rows_ AS (
  SELECT 'raw' AS layer, start_time, put_date FROM action_log
  UNION ALL SELECT 'clean', start_time, put_date FROM clean
),
b AS (
  SELECT 'hour' AS grain, make_timestamp(CAST(floor(start_time / 3600000) AS BIGINT) * 3600000000) AS bucket, layer FROM rows_ WHERE start_time IS NOT NULL
  UNION ALL SELECT 'day', make_timestamp(CAST(floor(start_time / 86400000) AS BIGINT) * 86400000000), layer FROM rows_ WHERE start_time IS NOT NULL
  UNION ALL SELECT 'load', CAST(CAST(try_strptime(put_date, '%Y%m%d') AS DATE) AS TIMESTAMP), layer FROM rows_
)
SELECT grain, bucket, layer, count(*) AS "rows" FROM b GROUP BY ALL"""

ACCOUNT_VISITORS_DAILY = """
WITH acs AS (""" + ACCOUNT_SESSIONS + """)
SELECT product_id, company, active_user, event_date, max(device_id) AS device_id, sum(action_count)::BIGINT AS action_count,
  sum(launch_count)::BIGINT AS launch_count, count(*) AS session_count
FROM acs GROUP BY ALL"""

RESOURCE_USAGE_LIFETIME = "WITH " + clean_cte("2026-09-01", "2026-10-15") + """,
pc AS (""" + PLATFORM_CATALOG + """),
rud AS (
  SELECT ce.product_id, ce.company, ce.province, ce.city, ce.active_user, pc.id, ce.event_date, count(*) AS events,
    max(ce.device_id) AS device_id, max(pc.title) AS title
  FROM ce JOIN pc ON ce.passive_obj = pc.id
  WHERE ce.action_title IN ('rs6001', 'rs6002', 'rs6003', 'rs6004') AND ce.country = 'Calandra'
  GROUP BY ce.product_id, ce.company, ce.province, ce.city, ce.active_user, pc.id, ce.event_date
)
SELECT product_id, company, active_user, id, title, sum(events)::BIGINT AS events,
  arg_max_null(province, _latest) AS province, arg_max_null(city, _latest) AS city, arg_max_null(device_id, _latest) AS device_id
FROM (
  SELECT *, (event_date, province IS NOT NULL, province, city IS NOT NULL, city, device_id IS NOT NULL, device_id) AS _latest
  FROM rud
) GROUP BY ALL"""

ACTIVITY_HISTOGRAM = "WITH " + clean_cte("2026-09-01", "2026-10-31") + """,
t AS (
  SELECT product_id, device_id, 'hour' AS grain,
    strftime(event_date, '%Y-%m-%d') || ' ' || lpad(CAST(CAST(floor((start_time % 86400000) / 3600000) AS BIGINT) AS VARCHAR), 2, '0') || ':00' AS period
  FROM ce
  UNION ALL SELECT product_id, device_id, 'day', strftime(event_date, '%Y-%m-%d') FROM ce
  UNION ALL SELECT product_id, device_id, 'week', strftime(event_date, '%G-W%V') FROM ce
  UNION ALL SELECT product_id, device_id, 'month', strftime(event_date, '%Y-%m') FROM ce
),
d AS (SELECT grain, period, product_id, device_id, count(*) AS n FROM t GROUP BY ALL)
SELECT grain, period, product_id,
  CASE WHEN n < 2 THEN 'A' WHEN n < 5 THEN 'B' WHEN n < 8 THEN 'C' WHEN n < 10 THEN 'D' WHEN n < 20 THEN 'E'
       WHEN n < 40 THEN 'F' WHEN n < 60 THEN 'G' WHEN n < 80 THEN 'H' ELSE 'I' END AS band,
  count(*) AS devices, sum(n)::BIGINT AS events
FROM d GROUP BY ALL"""

TOP_CLIENT_ATTRIBUTES = "WITH " + clean_cte() + """,
pr AS (""" + PROFILE_CLIENTS.replace("FROM action_log WHERE log_version = '2'", "FROM ce WHERE log_version = '2'").replace(
    "SELECT id, " + _kv('hardware', 'dpi'), "SELECT id, product_id, company, country, province, device_id, " + _kv('hardware', 'dpi')).replace(
    "SELECT e.id, upper(dpi)", "SELECT e.id, e.product_id, e.company, e.country, e.province, e.device_id, upper(dpi)") + """),
f AS (SELECT * REPLACE (CASE WHEN carrier IN ('SKYLINK', 'TELLUS', 'ORBIT') OR carrier IS NULL THEN carrier ELSE 'OTHER' END AS carrier) FROM pr),
u AS (
  SELECT 'dpi' AS attribute, product_id, company, country, province, device_id, dpi AS value FROM f
  UNION ALL SELECT 'brand', product_id, company, country, province, device_id, brand FROM f
  UNION ALL SELECT 'model', product_id, company, country, province, device_id, model FROM f
  UNION ALL SELECT 'os_family', product_id, company, country, province, device_id, os_family FROM f
  UNION ALL SELECT 'carrier', product_id, company, country, province, device_id, carrier FROM f
  UNION ALL SELECT 'network', product_id, company, country, province, device_id, network FROM f
),
c AS (SELECT attribute, product_id, company, country, province, value, count(DISTINCT device_id) AS devices FROM u GROUP BY ALL),
r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY attribute, product_id, company, country, province
                                    ORDER BY devices DESC, value ASC NULLS LAST) AS INTEGER) AS rank FROM c
)
SELECT * FROM r WHERE rank <= 10"""

ORGANIZATION_DIM = """
WITH rcur AS (""" + _CURRENT.format(key="region_code", table="region_changes", where="") + """),
r1 AS (SELECT * FROM rcur WHERE level = '1'),
r2 AS (SELECT c.region_code, p.region_name AS province, c.region_name AS city FROM rcur c JOIN r1 p ON c.parent_code = p.region_code WHERE c.level = '2'),
fr AS (
  SELECT region_code, region_name AS province, '' AS city, '' AS district FROM r1
  UNION ALL SELECT region_code, province, city, '' FROM r2
  UNION ALL SELECT c.region_code, p.province, p.city, c.region_name FROM rcur c JOIN r2 p ON c.parent_code = p.region_code WHERE c.level = '3' AND c.is_leaf = '0'
),
ocur AS (""" + _CURRENT.format(key="id", table="org_changes", where="") + """)
SELECT o.id, o.name, o.region_code, 'Calandra' AS country, fr.province, fr.city, fr.district
FROM ocur o JOIN fr ON o.region_code = fr.region_code"""

_RAW_ITEM = """CASE WHEN starts_with(passive_obj, '[Id:{') THEN split_part(substr(passive_obj, 6), '}', 1)
    WHEN position(',' IN passive_obj) > 0 THEN split_part(passive_obj, ',', 2)
    WHEN starts_with(passive_obj, '{') THEN substr(passive_obj, 2, 13) ELSE passive_obj END"""

RESOLVE_ITEMS = """
WITH r AS (
  SELECT id, """ + _RAW_ITEM + """ AS raw_item FROM action_log
  WHERE action_title IN ('bo1001', 'bo1002', 'lv2001', 'lv2002', 'rv3001', 'rv3002', 'dl5001', 'dl5002')
),
a AS (SELECT raw, min(canonical) AS canonical FROM code_aliases WHERE kind = 'tbid' GROUP BY raw),
i AS (""" + _CURRENT.format(key="id", table="item_changes", where="") + """)
SELECT r.id, r.raw_item, coalesce(a.canonical, r.raw_item) AS item_id, i.stage, i.grade, i.subject, i.volume, i.year, i.publisher
FROM r LEFT JOIN a ON a.raw = r.raw_item LEFT JOIN i ON i.id = coalesce(a.canonical, r.raw_item)"""

READ_CHANGE_LOG = r"""
SELECT user_id, row_timestamp,
  CASE WHEN regexp_full_match(row_timestamp, '\d+') THEN TRY_CAST(row_timestamp AS BIGINT) END AS version,
  row_status, put_date
FROM user_changes WHERE put_date <= '20261015'"""

_LOG_FIELDS = [
    "id", "remote_addr", "request_time", "log_version", "start_time", "end_time", "region", "product_id",
    "hardware", "os", "soft", "active_user", "active_org", "active_type", "passive_obj", "passive_type",
    "from_prod", "from_pos", "company", "action_title", "action_type", "request", "request_param",
    "group_type", "group_id", "result_flag", "result",
]

EXPORT_EVENT_LOG = "SELECT put_date, concat_ws('~', " + ", ".join(
    f"coalesce(CAST({c} AS VARCHAR), '')" for c in _LOG_FIELDS
) + """) AS line
FROM action_log
WHERE start_time > epoch_ms(TIMESTAMP '2026-09-10 00:00:00') AND start_time < epoch_ms(TIMESTAMP '2026-09-12 00:00:00')"""

CONTENT_INVENTORY_REPORTS = """
WITH pi AS (""" + PLATFORM_INVENTORY + """)
SELECT tb_id, origin, lib_day, files, bytes FROM pi"""

PRODUCT_DIM = """
WITH p AS (SELECT CASE WHEN company = 'partner_click' THEN '2105' ELSE product_id END AS code FROM action_log)
SELECT DISTINCT code, CAST(NULL AS VARCHAR) AS name, substr(code, 1, 3) AS parent FROM p WHERE coalesce(code, '') <> ''"""

# Sales cube: the fifteen sets beyond (app, channel); ids are bit masks over the
# ten cube columns (first column = highest bit, set bit = column absent).
_CUBE_COLS = ["app_id", "channel", "user_id", "item_id", "subject", "grade", "country", "province", "grant_type", "pay_month"]
_CUBE_SETS = [
    ["item_id", "subject", "grade"], ["item_id", "subject", "grade", "country", "province"], ["subject", "grade"],
    ["subject", "grade", "country", "province", "pay_month"], ["item_id", "grant_type"], ["item_id", "pay_month"],
    ["subject"], ["grade"], [], ["pay_month"], ["country", "province"], ["country", "province", "pay_month"],
    ["subject", "grade", "pay_month"], ["subject", "pay_month"], ["subject", "grade", "country", "province"],
]


def _cube_branch(extra: list[str]) -> str:
    cols = ["app_id", "channel", *extra]
    gid = sum(1 << (len(_CUBE_COLS) - 1 - i) for i, c in enumerate(_CUBE_COLS) if c not in cols)
    out = [c if c in cols else f"NULL AS {c}" for c in _CUBE_COLS if c != "user_id"]
    return (
        f"SELECT {', '.join(out)}, count(DISTINCT user_id) AS buyers, sum(quantity)::BIGINT AS quantity, {gid} AS gid "
        f"FROM sf GROUP BY {', '.join(cols)}"
    )


SALES_CUBE = _VISITOR_CHAIN + _FACT + "\n" + "\nUNION ALL\n".join(_cube_branch(e) for e in _CUBE_SETS)

ITEM_USAGE_CUBE = _ITEM_HISTORY + """,
icur AS (""" + _CURRENT.format(key="id", table="item_changes", where="") + """),
lw AS (SELECT iul.*, icur.stage, icur.subject, icur.grade FROM iul LEFT JOIN icur ON icur.id = iul.item_id)
SELECT product_id, company, province, stage, subject, grade, item_id, sum(dwell_ms)::BIGINT AS dwell_ms,
  sum(opens)::BIGINT AS opens, sum(events)::BIGINT AS events, count(DISTINCT active_user) AS users,
  GROUPING(product_id, company, province, stage, subject, grade, item_id) AS gid,
  CASE WHEN sum(opens) > 0 THEN CAST(round(sum(dwell_ms) / sum(opens)) AS BIGINT) ELSE 0 END AS mean_ms
FROM lw GROUP BY GROUPING SETS (
  (product_id, stage, company, province), (product_id, stage, company), (product_id, stage, province), (product_id, stage),
  (product_id, subject, company, province), (product_id, subject, company), (product_id, subject, province), (product_id, subject),
  (product_id, grade, company, province), (product_id, grade, company), (product_id, grade, province), (product_id, grade),
  (product_id, subject, grade), (product_id, item_id, subject), (product_id, company))"""

_BUYERS = """,
ol AS (""" + ORDER_LINES + """),
buyers AS (SELECT DISTINCT user_id FROM ol WHERE pay_day BETWEEN DATE '2026-09-01' AND DATE '2026-10-15'),
icur AS (""" + _CURRENT.format(key="id", table="item_changes", where="") + """)"""

BUYER_DWELL = _ITEM_HISTORY + _BUYERS + """,
lw AS (
  SELECT iul.*, icur.subject, icur.grade FROM iul LEFT JOIN icur ON icur.id = iul.item_id
  WHERE iul.active_user IN (SELECT user_id FROM buyers)
)
SELECT product_id, province, subject, grade, sum(dwell_ms)::BIGINT AS dwell_ms, sum(opens)::BIGINT AS opens,
  count(DISTINCT active_user) AS users, GROUPING(product_id, province, subject, grade) AS gid,
  CASE WHEN sum(opens) > 0 THEN CAST(round(sum(dwell_ms) / sum(opens)) AS BIGINT) ELSE 0 END AS mean_ms
FROM lw GROUP BY GROUPING SETS ((product_id, province, subject, grade), (product_id, province, subject), (product_id, province, grade))"""

BUYER_ACTIVE_DAYS = _ITEM_HISTORY + _BUYERS + """,
sw AS (
  SELECT DISTINCT s.product_id, s.province, icur.subject, icur.grade, s.active_user, s.event_date
  FROM isess s LEFT JOIN icur ON icur.id = s.item_id
  WHERE s.active_user IN (SELECT user_id FROM buyers)
)
SELECT product_id, province, subject, grade, count(DISTINCT (active_user, event_date)) AS user_days,
  count(DISTINCT active_user) AS users, GROUPING(product_id, province, subject, grade) AS gid,
  round(count(DISTINCT (active_user, event_date)) / count(DISTINCT active_user), 0) AS days_per_user
FROM sw GROUP BY GROUPING SETS ((product_id, province, subject, grade), (product_id, province, subject), (product_id, province, grade))"""

EVENTS_AS_MAPS = "SELECT id, MAP {" + ", ".join(
    f"'{c}': coalesce(CAST({c} AS VARCHAR), '')" for c in _LOG_FIELDS + ["put_date"]
) + "} AS fields FROM action_log"

IMPUTED_DWELL = "WITH " + clean_cte("2026-09-01", "2026-10-31") + _READING + """,
hr AS (SELECT *, make_timestamp(CAST(floor(start_time / 3600000) AS BIGINT) * 3600000000) AS hour FROM ri),
seq AS (
  SELECT *, lead(kind) OVER w AS nk, lead(start_time) OVER w AS nt FROM hr
  WINDOW w AS (PARTITION BY product_id, province, city, group_id, item_id, family, event_date, hour ORDER BY start_time, kind)
),
h AS (
  SELECT product_id, province, city, group_id, item_id, family, event_date, hour,
    coalesce(sum(nt - start_time) FILTER (WHERE kind = 0 AND nk = 1), 0) AS dwell_ms,
    count(*) FILTER (WHERE kind = 0 AND nk = 1) AS pairs, count(*) FILTER (WHERE kind = 0) AS opens
  FROM seq GROUP BY ALL
),
m AS (SELECT *, CASE WHEN pairs > 0 THEN dwell_ms / pairs ELSE 0.0 END AS mean_ms FROM h)
SELECT product_id, province, city, item_id, family, event_date, sum(mean_ms * opens) AS estimated_ms,
  sum(opens)::BIGINT AS opens, sum(dwell_ms)::BIGINT AS dwell_ms, count(*) AS "rows",
  CASE WHEN sum(opens) > 0 THEN sum(mean_ms * opens) / sum(opens) ELSE 0.0 END AS mean_ms
FROM m GROUP BY ALL"""

ENGAGEMENT_DISTRIBUTION = "WITH " + clean_cte() + _SESSIONS_SAFE + """,
dev AS (
  SELECT product_id, company, province, device_id, sum(launch_count) AS launches, sum(launch_used_time) AS seconds,
    CASE WHEN bool_or(coalesce(active_user, '') <> '') THEN 'member' ELSE 'guest' END AS member_type
  FROM ds WHERE device_id NOT IN ('', 'null') GROUP BY ALL
),
b AS (
  SELECT *, coalesce(round(seconds / nullif(launches, 0)), 0.0) AS pl FROM dev
),
rows_ AS (
  SELECT *, 'launches' AS dimension, CASE WHEN launches > 5 THEN '5+' ELSE CAST(launches AS VARCHAR) END AS bucket FROM b
  UNION ALL SELECT *, 'seconds', CASE WHEN seconds >= 3600 THEN '3600+' WHEN seconds >= 1800 THEN '1800-3600'
    WHEN seconds >= 600 THEN '600-1800' WHEN seconds >= 300 THEN '300-600' WHEN seconds >= 60 THEN '60-300'
    WHEN seconds >= 0 THEN '0-60' END FROM b
  UNION ALL SELECT *, 'per_launch', CASE WHEN pl >= 600 THEN '600+' WHEN pl >= 300 THEN '300-600' WHEN pl >= 180 THEN '180-300'
    WHEN pl >= 60 THEN '60-180' WHEN pl >= 30 THEN '30-60' WHEN pl >= 0 THEN '0-30' END FROM b
)
SELECT dimension, bucket, product_id, member_type, company, province, count(DISTINCT device_id) AS devices,
  sum(launches)::BIGINT AS launches, sum(seconds)::BIGINT AS seconds,
  GROUPING(dimension, bucket, product_id, member_type, company, province) AS gid,
  round(sum(seconds) / count(DISTINCT device_id)) AS mean_seconds,
  CASE WHEN sum(launches) > 0 THEN round(sum(seconds) / sum(launches)) END AS mean_launch_seconds
FROM rows_ GROUP BY GROUPING SETS (
  (dimension, bucket, product_id, member_type, company, province), (dimension, bucket, product_id, member_type, company),
  (dimension, bucket, product_id, member_type, province), (dimension, bucket, product_id, member_type))"""

CONFORM_USER_SOURCES = """
WITH u AS (SELECT * FROM user_changes WHERE put_date <= '20261015')
SELECT user_id, product_id, company, coalesce(nullif(real_name, ''), nullif(nick_name, ''), reg_name) AS display_name,
  phone, email, org_id, first_access_time AS registered_ms, 'direct' AS source
FROM u WHERE position('_' IN user_id) = 0
UNION ALL
SELECT split_part(user_id, '_', 2), product_id, company, coalesce(nullif(nick_name, ''), reg_name), '', email, org_id,
  first_access_time, split_part(user_id, '_', 1)
FROM u WHERE position('_' IN user_id) > 0"""

SOURCE_SNAPSHOT_LANDING = """
SELECT id, name, stage, grade, subject, volume, year, isbn, publisher, s_state,
  CAST(epoch_ms(TIMESTAMP '2026-10-15 00:00:00') AS VARCHAR) AS row_timestamp, '1' AS row_status, '20261015' AS put_date
FROM (""" + _CURRENT.format(key="id", table="item_changes", where="") + ")"
ACCOUNT_HISTORY = """
WITH u AS (
  SELECT * REPLACE (
    CASE WHEN position('_' IN user_id) > 0 THEN string_split(user_id, '_')[2] ELSE user_id END AS user_id,
    CASE WHEN company = 'partner_click' THEN '2105' ELSE product_id END AS product_id),
    CAST(row_timestamp AS BIGINT) AS version
  FROM user_changes WHERE put_date <= '20261015'
),
v AS (SELECT DISTINCT ON (user_id, product_id, company, version) * FROM u ORDER BY put_date DESC, org_id, province, city),
n AS (
  SELECT *, lead(version) OVER k AS until, lag(row_status IN ('1', '2')) OVER k AS was_live,
    lag((org_id, country, province, city)) OVER k AS was, (org_id, country, province, city) AS now
  FROM v WINDOW k AS (PARTITION BY user_id, product_id, company ORDER BY version)
),
i AS (
  SELECT *, sum(CASE WHEN was_live AND was IS NOT DISTINCT FROM now THEN 0 ELSE 1 END)
    OVER (PARTITION BY user_id, product_id, company ORDER BY version) AS island
  FROM n WHERE row_status IN ('1', '2')
)
SELECT user_id, product_id, company, org_id, country, province, city, min(version) AS valid_from,
  CASE WHEN bool_or(until IS NULL) THEN NULL ELSE max(until) END AS valid_to
FROM i GROUP BY user_id, product_id, company, org_id, country, province, city, island"""

BUYER_AT_PAYMENT = """
WITH h AS (""" + ACCOUNT_HISTORY + """),
o AS (
  SELECT app_id, app_order_id, user_id, epoch_ms(try_cast(pay_time AS TIMESTAMP)) AS pay_time
  FROM (
    SELECT DISTINCT ON (app_id, app_order_id) * FROM order_changes WHERE put_date <= '20261015'
    ORDER BY CAST(row_timestamp AS BIGINT) DESC, put_date DESC
  )
  WHERE row_status IN ('1', '2') AND s_state = '110' AND user_id <> '' AND try_cast(pay_time AS TIMESTAMP) IS NOT NULL
)
SELECT o.*, h.org_id, h.province, h.city
FROM o LEFT JOIN h ON h.user_id = o.user_id AND valid_from <= pay_time AND (valid_to IS NULL OR pay_time < valid_to)
QUALIFY row_number() OVER (
  PARTITION BY app_id, app_order_id ORDER BY (product_id = app_id) DESC NULLS LAST, valid_from DESC, product_id, company) = 1"""

AUDIENCE_HISTORY_BACKFILL = "WITH " + clean_cte("2026-09-01", "2026-10-31") + _SESSIONS_SAFE + _DAILY + """,
d AS (SELECT CAST(unnest(generate_series(DATE '2026-09-01', DATE '2026-10-31', INTERVAL 1 DAY)) AS DATE) AS count_date)
SELECT product_id, company, count_date, count(DISTINCT device_id) AS visitors, sum(action_count)::BIGINT AS events,
  sum(session_count)::BIGINT AS sessions
FROM vd JOIN d ON event_date <= count_date GROUP BY ALL"""

ITEM_USER_DOWNLOADS = "WITH " + clean_cte("2026-09-01", "2026-10-15") + """
SELECT product_id, company, country, province, city, district, active_user, """ + _RAW_ITEM + """ AS item, count(*) AS downloads
FROM ce WHERE action_title IN ('dl5001', 'dl5002') GROUP BY ALL"""

LIBRARY_ASSET_CATALOG = """
WITH r AS (""" + _CURRENT.format(key="rid", table="library_resources", where="") + """),
f AS (""" + _CURRENT.format(key="file_md5", table="library_files", where="") + """),
k AS (""" + _CURRENT.format(key="kind, id", table="library_links", where="") + """),
p AS (SELECT id, rid, attach_id FROM k WHERE kind = 'push'),
a AS (
  SELECT r.rid, NULL AS attach_id, p.id AS pid, r.file_md5 FROM r LEFT JOIN p ON p.rid = r.rid AND p.rid <> ''
  UNION ALL
  SELECT r.rid, k.id, p.id, k.file_md5 FROM r JOIN k ON k.kind = 'attachment' AND k.rid = r.rid AND k.rid <> ''
  LEFT JOIN p ON p.rid = r.rid AND p.attach_id = k.id AND p.attach_id <> ''
),
l AS (
  SELECT DISTINCT rid, create_time, string_split(path, ',')[-1] AS leaf
  FROM (SELECT rid, create_time, unnest(string_split(tid1_path, '|')) AS path FROM r) WHERE path <> ''
)
SELECT a.rid, a.attach_id, a.pid, l.leaf, coalesce(c.canonical, '') AS item_id, f.file_md5, f.file_size, f.file_extension, l.create_time
FROM a JOIN f ON f.file_md5 = a.file_md5 AND f.file_md5 <> '' JOIN l ON l.rid = a.rid
LEFT JOIN k n ON n.kind = 'node' AND n.id = l.leaf AND n.id <> ''
LEFT JOIN code_aliases c ON c.kind = 'chapter' AND c.raw = n.chapter_id AND c.raw <> ''"""

_MONTH = "CASE WHEN regexp_full_match({0}[1:7], '[0-9]{{4}}-(0[1-9]|1[0-2])') THEN {0}[1:7] ELSE 'none' END"

ORDER_HISTORY_LANDING = f"""
SELECT source, shard, id, '1790812800000' AS row_timestamp, '1' AS row_status, '20260000' AS put_date FROM (
  SELECT 'header' AS source, {_MONTH.format("pay_time")} AS shard, id FROM order_changes
  UNION ALL SELECT 'line', {_MONTH.format("start_time")}, id FROM order_line_changes
  UNION ALL SELECT 'resource', CASE WHEN regexp_matches(id, '[0-9]$') THEN id[-1] ELSE 'none' END, id FROM resource_changes)"""

ORGANIZATION_USAGE = "WITH " + clean_cte("2026-09-16", "2026-10-15") + _SESSIONS_SAFE + _DAILY + _ITEM_SESSIONS_BODY + _USER_DAILY + """,
account AS (SELECT user_id, product_id, company, org_id FROM (""" + CURRENT_USERS + """)),
org AS (SELECT id, name, province, city FROM (""" + ORGANIZATION_DIM + """)),
seen AS (SELECT DISTINCT active_user, product_id, company FROM vd),
reading AS (SELECT active_user, product_id, company, sum(dwell_ms) AS dwell_ms, sum(opens) AS opens FROM iud GROUP BY ALL)
SELECT org.id AS org_id, org.name, org.province, org.city, count(DISTINCT user_id) AS registered,
  count(DISTINCT seen.active_user) AS active,
  CAST(round(CAST(100 * count(DISTINCT seen.active_user) AS DECIMAL(18, 6)) / count(DISTINCT user_id) + 1e-9, 2) AS DECIMAL(5, 2)) AS active_pct,
  coalesce(sum(dwell_ms), 0)::BIGINT AS dwell_ms, coalesce(sum(opens), 0)::BIGINT AS opens
FROM org JOIN account a ON a.org_id = org.id
LEFT JOIN seen ON seen.active_user = a.user_id AND seen.product_id = a.product_id AND seen.company = a.company
LEFT JOIN reading r ON r.active_user = a.user_id AND r.product_id = a.product_id AND r.company = a.company
GROUP BY ALL"""

_LIVE_ORDERS = _CURRENT.format(key="app_id, app_order_id", table="order_changes", where="WHERE put_date <= '20261015'")

PURCHASE_JOURNEY = "WITH " + clean_cte("2026-09-01", "2026-10-15") + """,
o AS (
  SELECT app_id, app_order_id, user_id, epoch_ms(try_strptime(pay_time, '%Y-%m-%d %H:%M:%S')) AS paid
  FROM (""" + _LIVE_ORDERS + """) WHERE s_state = '110' AND user_id <> '' AND try_strptime(pay_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL
),
ol AS (SELECT app_id, app_order_id, item_id FROM (""" + ORDER_LINES + """)),
e AS (
  SELECT active_user, start_time, group_id, action_title, coalesce(t.canonical, raw_item) AS item_id
  FROM (SELECT *, """ + _RAW_ITEM + """ AS raw_item FROM ce) LEFT JOIN code_aliases t ON t.kind = 'tbid' AND t.raw = raw_item
)
SELECT o.app_id, o.app_order_id, o.user_id, count(e.start_time) AS events, count(DISTINCT e.group_id) AS sessions,
  max(e.start_time) AS last_time,
  coalesce(bool_or(e.action_title IN ('bo1001', 'lv2001', 'rv3001') AND EXISTS (
    SELECT 1 FROM ol WHERE ol.app_id = o.app_id AND ol.app_order_id = o.app_order_id AND ol.item_id = e.item_id)), false) AS opened_item
FROM o LEFT JOIN e ON e.active_user = o.user_id AND e.start_time >= o.paid - 604800000 AND e.start_time < o.paid
GROUP BY ALL"""

ITEM_ACTIVATION = "WITH " + clean_cte("2026-09-01", "2026-10-15") + """,
g AS (
  SELECT DISTINCT ON (id) * FROM entitlement_changes WHERE put_date <= '20261015' ORDER BY CAST(row_timestamp AS BIGINT) DESC, put_date DESC
),
held AS (
  SELECT user_id, item_id, min(day) AS day FROM (
    SELECT user_id, item_id, pay_day AS day FROM (""" + ORDER_LINES + """) WHERE s_state = '110'
    UNION ALL
    SELECT user_id, ctree_id, CAST(try_strptime(s_create_time, '%Y-%m-%d %H:%M:%S') AS DATE) FROM g
    WHERE row_status = '1' AND s_state = '110')
  WHERE user_id <> '' AND item_id <> '' AND day <= DATE '2026-10-15' GROUP BY 1, 2
),
e AS (
  SELECT DISTINCT active_user, event_date, coalesce(t.canonical, raw_item) AS item_id
  FROM (SELECT *, """ + _RAW_ITEM + """ AS raw_item FROM ce WHERE action_title IN ('bo1001', 'lv2001', 'rv3001'))
  LEFT JOIN code_aliases t ON t.kind = 'tbid' AND t.raw = raw_item
),
f AS (
  SELECT h.user_id, h.item_id, h.day, min(e.event_date) AS opened
  FROM held h LEFT JOIN e ON e.active_user = h.user_id AND e.item_id = h.item_id AND e.event_date >= h.day GROUP BY 1, 2, 3
)
SELECT item_id, count(*) AS holders, count(opened) AS openers,
  round(count(opened)::DECIMAL(20, 6) * 100 / count(*), 2)::DECIMAL(5, 2) AS opened_pct, avg(opened - day) AS mean_days
FROM f GROUP BY item_id"""

PEAK_SESSIONS = "WITH " + clean_cte("2026-09-01", "2026-10-31") + _SESSIONS_SAFE + """,
open AS (
  SELECT a.product_id, a.event_date, a.first_access_time AS began,
    (SELECT count(*) FROM ds b WHERE b.product_id = a.product_id AND b.event_date = a.event_date
      AND b.first_access_time <= a.first_access_time AND b.last_access_time >= a.first_access_time) AS n
  FROM ds a
)
SELECT product_id, event_date, count(*) AS sessions, max(n) AS peak, min(struct_pack(less := -n, began := began)).began AS peak_time
FROM open GROUP BY 1, 2"""

EXERCISE_RESULTS = r"""
WITH a AS (SELECT DISTINCT ON (id) * FROM answer_log ORDER BY put_date DESC),
n AS (
  SELECT *, regexp_replace(score, '^\s+|\s+$', '', 'g') AS s, regexp_replace(total_points, '^\s+|\s+$', '', 'g') AS t FROM a
),
m AS (
  SELECT *, complete_status = '1' AND regexp_full_match(s, '[0-9]+(\.[0-9]+)?') AND regexp_full_match(t, '[0-9]+(\.[0-9]+)?')
    AND TRY_CAST(t AS DOUBLE) > 0 AS counts FROM n
)
SELECT ctree_id, rel_id, count(*) AS answers, count(DISTINCT nullif(user_id, '')) AS accounts,
  count(*) FILTER (WHERE complete_status = '1') AS finished, count(*) FILTER (WHERE counts) AS scored,
  100 * sum(TRY_CAST(s AS DOUBLE)) FILTER (WHERE counts) / sum(TRY_CAST(t AS DOUBLE)) FILTER (WHERE counts) AS points_pct
FROM m GROUP BY 1, 2"""


def _reference_check(table: str, key: str, column: str, parent: str, parent_key: str, same: str = "", root: str = "") -> str:
    newest = "SELECT DISTINCT ON ({key}) * FROM {table} ORDER BY CAST(row_timestamp AS BIGINT) DESC, put_date DESC, row_status DESC"
    return f"""
SELECT '{table}.{column}' AS relation, count(*) AS checked,
  count(*) FILTER (WHERE p.{parent_key} IS NULL) AS missing, count(*) FILTER (WHERE p.row_status NOT IN ('1', '2')) AS deleted
FROM ({newest.format(key=key, table=table)}, {column} DESC NULLS LAST) c
LEFT JOIN ({newest.format(key=f"{same + ', ' if same else ''}{parent_key}", table=parent)}) p
  ON p.{parent_key} = c.{column} {f"AND p.{same} = c.{same}" if same else ""}
WHERE c.row_status IN ('1', '2') AND c.{column} NOT IN ('', '{root}')"""


CHECK_REFERENCES = " UNION ALL ".join([
    _reference_check("order_line_changes", "app_id, app_order_id, id", "app_order_id", "order_changes", "app_order_id", "app_id"),
    _reference_check("order_line_changes", "app_id, app_order_id, id", "product_id", "item_changes", "id"),
    _reference_check("resource_changes", "id", "tb_id", "item_changes", "id"),
    _reference_check("library_resources", "rid", "file_md5", "library_files", "file_md5"),
    _reference_check("org_changes", "id", "region_code", "region_changes", "region_code"),
    _reference_check("region_changes", "region_code", "parent_code", "region_changes", "region_code", root="0"),
    _reference_check("user_changes", "user_id, product_id, company", "org_id", "org_changes", "id"),
])

REVENUE_BY_MONTH = """
SELECT app_id, sale_channel_id AS channel, strftime(try_strptime(pay_time, '%Y-%m-%d %H:%M:%S'), '%Y-%m') AS pay_month,
  count(*) AS orders, sum(price)::DECIMAL(18, 2) AS paid, coalesce(sum(price) FILTER (WHERE s_state = '130'), 0)::DECIMAL(18, 2) AS refunded,
  coalesce(sum(price) FILTER (WHERE s_state = '110'), 0)::DECIMAL(18, 2) AS net
FROM (SELECT *, coalesce(TRY_CAST(pay_price AS DECIMAL(18, 2)), 0) AS price FROM (""" + _LIVE_ORDERS + """))
WHERE s_state IN ('110', '130') GROUP BY ALL"""

VISITOR_RETENTION = "WITH " + clean_cte("2026-09-01", "2026-10-31") + _SESSIONS_SAFE + _DAILY + """,
w AS (SELECT DISTINCT product_id, device_id, CAST(date_trunc('week', event_date) AS DATE) AS week FROM vd),
c AS (SELECT product_id, device_id, min(week) AS cohort_week FROM w GROUP BY ALL),
g AS (
  SELECT product_id, cohort_week, count(*) AS cohort_devices,
    CAST(unnest(generate_series(0, date_diff('day', cohort_week, DATE '2026-10-26') // 7)) AS INTEGER) AS week_no
  FROM c GROUP BY product_id, cohort_week
),
a AS (SELECT product_id, cohort_week, date_diff('day', cohort_week, week) // 7 AS week_no, count(*) AS n FROM w JOIN c USING (product_id, device_id) GROUP BY ALL)
SELECT product_id, cohort_week, week_no, cohort_devices, coalesce(n, 0) AS active_devices,
  CAST(round(CAST(100 * coalesce(n, 0) AS DECIMAL(18, 6)) / cohort_devices + 1e-9, 2) AS DECIMAL(5, 2)) AS pct
FROM g LEFT JOIN a USING (product_id, cohort_week, week_no)"""


ORACLES = {
    "account_history": ACCOUNT_HISTORY,
    "repair_clean_events": REPAIR_CLEAN_EVENTS,
    "check_references": CHECK_REFERENCES,
    "exercise_results": EXERCISE_RESULTS,
    "item_activation": ITEM_ACTIVATION,
    "peak_sessions": PEAK_SESSIONS,
    "buyer_at_payment": BUYER_AT_PAYMENT,
    "audience_history_backfill": AUDIENCE_HISTORY_BACKFILL,
    "item_user_downloads": ITEM_USER_DOWNLOADS,
    "library_asset_catalog": LIBRARY_ASSET_CATALOG,
    "order_history_landing": ORDER_HISTORY_LANDING,
    "organization_usage": ORGANIZATION_USAGE,
    "purchase_journey": PURCHASE_JOURNEY,
    "revenue_by_month": REVENUE_BY_MONTH,
    "visitor_retention": VISITOR_RETENTION,
    "clean_events_daily": CLEAN_EVENTS_DAILY,
    "device_sessions": DEVICE_SESSIONS,
    "launch_metrics": LAUNCH_METRICS,
    "visitor_daily": VISITOR_DAILY,
    "visitor_lifetime": VISITOR_LIFETIME,
    "new_visitors": NEW_VISITORS,
    "audience_daily": AUDIENCE_DAILY,
    "audience_total": AUDIENCE_TOTAL,
    "active_accounts": ACTIVE_ACCOUNTS,
    "dedupe_events": DEDUPE_EVENTS,
    "filter_events": FILTER_EVENTS,
    "current_state": CURRENT_STATE,
    "current_users": CURRENT_USERS,
    "flatten_regions": FLATTEN_REGIONS,
    "order_lines": ORDER_LINES,
    "resolution_counts": RESOLUTION_COUNTS,
    "platform_catalog": PLATFORM_CATALOG,
    "geolocate_events": GEOLOCATE_EVENTS,
    "resolve_device": RESOLVE_DEVICE,
    "remap_codes": REMAP_CODES,
    "profile_clients": PROFILE_CLIENTS,
    "dwell_time": DWELL_TIME,
    "item_sessions": ITEM_SESSIONS,
    "item_downloads": ITEM_DOWNLOADS,
    "browser_counts": BROWSER_COUNTS,
    "visit_depth": VISIT_DEPTH,
    "visit_frequency": VISIT_FREQUENCY,
    "audience_since": AUDIENCE_SINCE,
    "audience_new": AUDIENCE_NEW,
    "period_audience": PERIOD_AUDIENCE,
    "library_catalog": LIBRARY_CATALOG,
    "published_items": PUBLISHED_ITEMS,
    "assign_event_date": ASSIGN_EVENT_DATE,
    "action_trend": ACTION_TREND,
    "user_area": USER_AREA,
    "dominant_area": DOMINANT_AREA,
    "sales_fact": SALES_FACT,
    "sales_daily": SALES_DAILY,
    "cumulative_buyers": CUMULATIVE_BUYERS,
    "tracking_coverage": TRACKING_COVERAGE,
    "registered_total": REGISTERED_TOTAL,
    "item_daily": ITEM_DAILY,
    "unique_ips": UNIQUE_IPS,
    "traffic_ratios": TRAFFIC_RATIOS,
    "activity_counts": ACTIVITY_COUNTS,
    "visitor_geography": VISITOR_GEOGRAPHY,
    "library_inventory": LIBRARY_INVENTORY,
    "inventory_summary": INVENTORY_SUMMARY,
    "platform_inventory": PLATFORM_INVENTORY,
    "new_registrations": NEW_REGISTRATIONS,
    "organization_dim": ORGANIZATION_DIM,
    "resolve_items": RESOLVE_ITEMS,
    "read_change_log": READ_CHANGE_LOG,
    "export_event_log": EXPORT_EVENT_LOG,
    "content_inventory_reports": CONTENT_INVENTORY_REPORTS,
    "product_dim": PRODUCT_DIM,
    "sales_cube": SALES_CUBE,
    "item_usage_cube": ITEM_USAGE_CUBE,
    "buyer_dwell": BUYER_DWELL,
    "buyer_active_days": BUYER_ACTIVE_DAYS,
    "events_as_maps": EVENTS_AS_MAPS,
    "imputed_dwell": IMPUTED_DWELL,
    "engagement_distribution": ENGAGEMENT_DISTRIBUTION,
    "conform_user_sources": CONFORM_USER_SOURCES,
    "source_snapshot_landing": SOURCE_SNAPSHOT_LANDING,
    "item_user_daily": ITEM_USER_DAILY,
    "item_user_lifetime": ITEM_USER_LIFETIME,
    "new_item_users": NEW_ITEM_USERS,
    "related_items": RELATED_ITEMS,
    "item_usage_by_area": ITEM_USAGE_BY_AREA,
    "item_usage_trend": ITEM_USAGE_TREND,
    "clean_events_backfill_month": CLEAN_EVENTS_BACKFILL_MONTH,
    "account_sessions": ACCOUNT_SESSIONS,
    "resource_usage_daily": RESOURCE_USAGE_DAILY,
    "engagement_summary": ENGAGEMENT_SUMMARY,
    "client_combinations": CLIENT_COMBINATIONS,
    "purchase_conversion": PURCHASE_CONVERSION,
    "buyer_counts": BUYER_COUNTS,
    "sales_by_item": SALES_BY_ITEM,
    "sales_by_area": SALES_BY_AREA,
    "event_volume": EVENT_VOLUME,
    "account_visitors_daily": ACCOUNT_VISITORS_DAILY,
    "resource_usage_lifetime": RESOURCE_USAGE_LIFETIME,
    "activity_histogram": ACTIVITY_HISTOGRAM,
    "top_client_attributes": TOP_CLIENT_ATTRIBUTES,
    # Daily jobs return one of their published tables.
    "audience_reports_daily": AUDIENCE_DAILY,
    "sessions_and_visitors_daily": NEW_VISITORS,
    "item_usage_daily": ITEM_DAILY,
    "web_traffic_reports": VISIT_DEPTH,
    "sales_reports": SALES_DAILY,
}
