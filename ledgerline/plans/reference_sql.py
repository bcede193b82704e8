"""Reference SQL (DuckDB dialect) stating what the core batch queries return.

Each constant is a complete query over the topic tables registered as views
under their own names (sale_topic, salesman_topic, product_topic). The tests run
it with DuckDB on the same Parquet files and compare the result with the Spark
job, so the decoding rules, the as-of join and the rounding are checked by an
independent engine.
"""

from __future__ import annotations

# Decoding and the dimension tables, shared by the queries below.
_BASE = r"""
WITH
sale_rec AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY "partition", "offset" ORDER BY "partition") AS _n FROM sale_topic
  ) WHERE _n = 1
),
sale_json AS (
  SELECT *, CASE WHEN json_valid(value) THEN value END AS jv FROM sale_rec
),
sale_fields AS (
  SELECT "partition", "offset", CAST("timestamp" AS TIMESTAMPTZ) AS ts, value,
    jv IS NOT NULL AND regexp_matches(value, '^\s*\{[\s\S]*\}\s*$') AS is_obj,
    json_type(jv, '$.salesman_id') AS t_s, json_type(jv, '$.product_id') AS t_p, json_type(jv, '$.price') AS t_c,
    CASE WHEN json_type(jv, '$.salesman_id') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'VARCHAR')
         THEN TRY_CAST(json_extract_string(jv, '$.salesman_id') AS DECIMAL(38, 18)) END AS d_s,
    CASE WHEN json_type(jv, '$.product_id') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'VARCHAR')
         THEN TRY_CAST(json_extract_string(jv, '$.product_id') AS DECIMAL(38, 18)) END AS d_p,
    CASE WHEN json_type(jv, '$.price') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'VARCHAR')
         THEN TRY_CAST(json_extract_string(jv, '$.price') AS DECIMAL(38, 18)) END AS d_c
  FROM sale_json
),
sale_checked AS (
  SELECT *,
    CASE WHEN d_s = floor(d_s) AND d_s BETWEEN -9223372036854775808 AND 9223372036854775807 THEN CAST(d_s AS BIGINT) END AS sid,
    CASE WHEN d_p = floor(d_p) AND d_p BETWEEN -9223372036854775808 AND 9223372036854775807 THEN CAST(d_p AS BIGINT) END AS pid,
    CASE WHEN d_c * 100 = floor(d_c * 100) AND abs(d_c) < 1e16 THEN CAST(d_c AS DECIMAL(18, 2)) END AS price
  FROM sale_fields
),
sale_status AS (
  SELECT *,
    CASE WHEN value IS NULL THEN 'null_value'
         WHEN NOT is_obj THEN 'bad_json'
         WHEN t_s IS NULL OR t_s = 'NULL' OR t_p IS NULL OR t_p = 'NULL' OR t_c IS NULL OR t_c = 'NULL' THEN 'missing_field'
         WHEN sid IS NULL OR pid IS NULL OR price IS NULL THEN 'bad_number'
    END AS reason
  FROM sale_checked
),
sales AS (
  SELECT "partition", "offset", ts, sid AS salesman_id, pid AS product_id, price FROM sale_status WHERE reason IS NULL
),
dim_rec AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY topic, "partition", "offset" ORDER BY "partition") AS _n
    FROM (SELECT * FROM salesman_topic UNION ALL SELECT * FROM product_topic)
  ) WHERE _n = 1
),
dim_json AS (
  SELECT *, CASE WHEN json_valid(value) THEN value END AS jv FROM dim_rec
),
dim_fields AS (
  SELECT topic, key, "partition", "offset", CAST("timestamp" AS TIMESTAMPTZ) AS ts, value, jv,
    jv IS NOT NULL AND regexp_matches(value, '^\s*\{[\s\S]*\}\s*$') AS is_obj,
    json_type(jv, '$.id') AS t_id, json_type(jv, '$.name') AS t_name,
    CASE WHEN json_type(jv, '$.id') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'VARCHAR')
         THEN TRY_CAST(json_extract_string(jv, '$.id') AS DECIMAL(38, 18)) END AS d_id
  FROM dim_json
),
dims AS (
  SELECT topic, key, "partition", "offset", ts,
    CASE WHEN value IS NULL THEN 'delete'
         WHEN is_obj AND t_id IS NOT NULL AND t_id <> 'NULL' AND d_id = floor(d_id)
              AND d_id BETWEEN -9223372036854775808 AND 9223372036854775807
              AND (t_name IS NULL OR t_name IN ('NULL', 'VARCHAR')) THEN 'upsert'
         ELSE 'invalid' END AS kind,
    CAST(d_id AS BIGINT) AS id,
    CASE WHEN t_name = 'VARCHAR' THEN json_extract_string(jv, '$.name') END AS name
  FROM dim_fields
),
live AS (SELECT * FROM dims WHERE key IS NOT NULL AND kind IN ('upsert', 'delete')),
latest AS (
  SELECT topic, key, id, name, "offset" FROM (
    SELECT *, row_number() OVER (PARTITION BY topic, key ORDER BY "offset" DESC, "partition" DESC) AS _r FROM live
  ) WHERE _r = 1 AND kind = 'upsert'
),
enriched AS (
  SELECT s."partition", s."offset", s.ts, m.id AS salesman_id, p.id AS product_id,
         m.name AS salesman_name, p.name AS product_name, s.price
  FROM sales s
  JOIN latest m ON m.topic = 'salesmen' AND m.key = CAST(s.salesman_id AS VARCHAR)
  JOIN latest p ON p.topic = 'products' AND p.key = CAST(s.product_id AS VARCHAR)
),
versions AS (
  SELECT topic, key, kind, id, name, ts AS valid_from,
         lead(ts) OVER (PARTITION BY topic, key ORDER BY ts, "offset") AS valid_to
  FROM live
),
as_of AS (
  SELECT s."partition", s."offset", s.ts, m.id AS salesman_id, p.id AS product_id,
         m.name AS salesman_name, p.name AS product_name, s.price
  FROM sales s
  JOIN versions m ON m.topic = 'salesmen' AND m.kind = 'upsert' AND m.key = CAST(s.salesman_id AS VARCHAR)
       AND s.ts >= m.valid_from AND (m.valid_to IS NULL OR s.ts < m.valid_to)
  JOIN versions p ON p.topic = 'products' AND p.kind = 'upsert' AND p.key = CAST(s.product_id AS VARCHAR)
       AND s.ts >= p.valid_from AND (p.valid_to IS NULL OR s.ts < p.valid_to)
)
"""

# Rounded-up average of an exact total over a count, at two decimals, in integer cents.
_CEIL_AVG = (
    "CAST((CAST({t} * 100 AS HUGEINT) // {n} + CASE WHEN CAST({t} * 100 AS HUGEINT) % {n} > 0 THEN 1 ELSE 0 END)"
    " / 100.0 AS DECIMAL(18, 2))"
)


def _summary_sql(source: str) -> str:
    avg = _CEIL_AVG.format(t="total_amount_sales", n="sales_count")
    return _BASE + f"""
SELECT id, name, sales_count, total_amount_sales, {avg} AS avg_amount_sales FROM (
  SELECT salesman_id AS id,
         arg_max_null(salesman_name, ("ts", "partition", "offset")) AS name,
         count(*) AS sales_count,
         CAST(sum(price) AS DECIMAL(28, 2)) AS total_amount_sales
  FROM {source} GROUP BY salesman_id
)
"""


def _board_sql(source: str, ascending: bool) -> str:
    order = "ASC" if ascending else "DESC"
    return _BASE + f"""
SELECT product_id, CAST(rank AS INTEGER) AS rank, price, salesman_id, salesman_name, product_name FROM (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY price {order}) AS rank FROM (
    SELECT * FROM (
      SELECT *, row_number() OVER (PARTITION BY product_id, price ORDER BY ts, "partition", "offset") AS _f
      FROM {source}
    ) WHERE _f = 1
  )
) WHERE rank <= 3
"""


SCAN_SALES = _BASE + """
SELECT "partition", "offset", ts AS "timestamp", salesman_id, product_id, price FROM sales
"""

SKIP_MALFORMED = _BASE + """
SELECT "partition", "offset", reason IS NULL AS ok, reason FROM sale_status
"""

LATEST_SALESMEN = _BASE + """
SELECT key, id, name, "offset" FROM latest WHERE topic = 'salesmen'
"""

LATEST_PRODUCTS = _BASE + """
SELECT key, id, name, "offset" FROM latest WHERE topic = 'products'
"""

SALESMAN_VERSIONS = _BASE + """
SELECT key, "offset", id, name, valid_from, valid_to FROM (
  SELECT topic, key, kind, id, name, "offset", ts AS valid_from,
         lead(ts) OVER (PARTITION BY topic, key ORDER BY ts, "offset") AS valid_to
  FROM live
) WHERE topic = 'salesmen' AND kind = 'upsert'
"""

ENRICHED_LATEST = _BASE + """
SELECT "partition", "offset", ts AS "timestamp", salesman_id, product_id, salesman_name, product_name, price FROM enriched
"""

ENRICHED_AS_OF = _BASE + """
SELECT "partition", "offset", ts AS "timestamp", salesman_id, product_id, salesman_name, product_name, price FROM as_of
"""

SALESMAN_SUMMARY = _summary_sql("enriched")
SUMMARY_AS_OF_HISTORY = _summary_sql("as_of")

PRODUCT_CEILING_AVERAGE = _BASE + f"""
SELECT product_id, sales, total, {_CEIL_AVG.format(t="total", n="sales")} AS avg_price_up FROM (
  SELECT product_id, count(*) AS sales, CAST(sum(price) AS DECIMAL(28, 2)) AS total FROM enriched GROUP BY product_id
)
"""

LATEST_NAME = _BASE + """
SELECT salesman_id AS id,
       arg_max_null(salesman_name, (ts, "partition", "offset")) AS name,
       CAST(arg_max_null("partition", (ts, "partition", "offset")) AS INTEGER) AS last_partition,
       arg_max_null("offset", (ts, "partition", "offset")) AS last_offset
FROM enriched GROUP BY salesman_id
"""

RUNNING_SUMMARY = _BASE + f"""
SELECT "partition", "offset", id, name, sales_count, total_amount_sales,
       {_CEIL_AVG.format(t="total_amount_sales", n="sales_count")} AS avg_amount_sales FROM (
  SELECT "partition", "offset", salesman_id AS id, salesman_name AS name,
         count(*) OVER w AS sales_count, CAST(sum(price) OVER w AS DECIMAL(28, 2)) AS total_amount_sales
  FROM enriched
  WINDOW w AS (PARTITION BY salesman_id ORDER BY ts, "partition", "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
"""

DISTINCT_PRICE_FIRST = _BASE + """
SELECT product_id, price, "partition", "offset", salesman_id, salesman_name, product_name FROM (
  SELECT *, row_number() OVER (PARTITION BY product_id, price ORDER BY ts, "partition", "offset") AS _f FROM enriched
) WHERE _f = 1
"""

PRODUCT_BOARD = _board_sql("enriched", True)
PRODUCT_BOARD_DESC = _board_sql("enriched", False)
HISTORY_BOARD = _board_sql("as_of", True)

PRODUCT_LEADER = _BASE + """
SELECT CAST(product_id AS VARCHAR) AS id,
       arg_min_null(product_name, (price, ts, "partition", "offset")) AS description,
       min(price) AS price
FROM enriched GROUP BY product_id
"""

LEADER_REPORT = _BASE + """
SELECT row_number() OVER (ORDER BY price DESC, id ASC) AS position, id, description, price FROM (
  SELECT CAST(product_id AS VARCHAR) AS id,
         arg_min_null(product_name, (price, ts, "partition", "offset")) AS description,
         min(price) AS price
  FROM as_of GROUP BY product_id
)
"""

RUNNING_LEADER = _BASE + """
SELECT "partition", "offset", CAST(product_id AS VARCHAR) AS id,
       arg_min_null(product_name, (price, ts, "partition", "offset")) OVER w AS description,
       min(price) OVER w AS price
FROM enriched
WINDOW w AS (PARTITION BY product_id ORDER BY ts, "partition", "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

UNMATCHED_SALES = _BASE + """
, spans AS (
  SELECT topic, key, kind, ts AS valid_from,
         lead(ts) OVER (PARTITION BY topic, key ORDER BY ts, "offset") AS valid_to,
         bool_or(kind = 'upsert') OVER (PARTITION BY topic, key) AS has_upsert,
         min(ts) OVER (PARTITION BY topic, key) AS first_ts
  FROM live
),
keyinfo AS (SELECT DISTINCT topic, key, has_upsert, first_ts FROM spans),
checked AS (
  SELECT s.*,
    (SELECT CASE WHEN NOT k.has_upsert THEN 'no' WHEN s.ts < k.first_ts THEN 'not_yet' END
       FROM keyinfo k WHERE k.topic = 'salesmen' AND k.key = CAST(s.salesman_id AS VARCHAR)) AS s_pre,
    (SELECT sp.kind FROM spans sp WHERE sp.topic = 'salesmen' AND sp.key = CAST(s.salesman_id AS VARCHAR)
       AND s.ts >= sp.valid_from AND (sp.valid_to IS NULL OR s.ts < sp.valid_to)) AS s_kind,
    (SELECT CASE WHEN NOT k.has_upsert THEN 'no' WHEN s.ts < k.first_ts THEN 'not_yet' END
       FROM keyinfo k WHERE k.topic = 'products' AND k.key = CAST(s.product_id AS VARCHAR)) AS p_pre,
    (SELECT sp.kind FROM spans sp WHERE sp.topic = 'products' AND sp.key = CAST(s.product_id AS VARCHAR)
       AND s.ts >= sp.valid_from AND (sp.valid_to IS NULL OR s.ts < sp.valid_to)) AS p_kind,
    EXISTS (SELECT 1 FROM keyinfo k WHERE k.topic = 'salesmen' AND k.key = CAST(s.salesman_id AS VARCHAR)) AS s_known,
    EXISTS (SELECT 1 FROM keyinfo k WHERE k.topic = 'products' AND k.key = CAST(s.product_id AS VARCHAR)) AS p_known
  FROM sales s
)
SELECT "partition", "offset", ts AS "timestamp", salesman_id, product_id, price,
  CASE WHEN NOT s_known OR s_pre = 'no' THEN 'no_salesman'
       WHEN s_pre = 'not_yet' THEN 'salesman_not_yet'
       WHEN s_kind = 'delete' THEN 'salesman_deleted'
       WHEN NOT p_known OR p_pre = 'no' THEN 'no_product'
       WHEN p_pre = 'not_yet' THEN 'product_not_yet'
       WHEN p_kind = 'delete' THEN 'product_deleted'
  END AS reason
FROM checked
WHERE NOT (s_known AND s_pre IS NULL AND s_kind = 'upsert' AND p_known AND p_pre IS NULL AND p_kind = 'upsert')
"""

LEADER_CHANGES = _BASE + """
, led AS (
  SELECT product_id, "partition", "offset", ts,
         arg_min_null(product_name, (price, ts, "partition", "offset")) OVER w AS description,
         min(price) OVER w AS price,
         arg_min_null(("partition", "offset"), (price, ts, "partition", "offset")) OVER w AS lead_id
  FROM as_of
  WINDOW w AS (PARTITION BY product_id ORDER BY ts, "partition", "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT product_id, "partition", "offset", price, description FROM (
  SELECT *, lag(lead_id) OVER (PARTITION BY product_id ORDER BY ts, "partition", "offset") AS prev FROM led
) WHERE prev IS NULL OR prev <> lead_id
"""

# A fixed instant used by the as-of and incremental queries.
_CUTOFF = "TIMESTAMPTZ '2026-05-01 00:00:00+00'"

SUMMARY_BEFORE_CUTOFF = _summary_sql(f"(SELECT * FROM as_of WHERE ts < {_CUTOFF})")
BOARD_BEFORE_CUTOFF = _board_sql(f"(SELECT * FROM as_of WHERE ts < {_CUTOFF})", True)

PRODUCT_LEADER_DESC = _BASE + """
SELECT CAST(product_id AS VARCHAR) AS id,
       arg_min_null(product_name, (-price, ts, "partition", "offset")) AS description,
       max(price) AS price
FROM enriched GROUP BY product_id
"""

LEADER_REPORT_DESC = _BASE + """
SELECT row_number() OVER (ORDER BY price DESC, id ASC) AS position, id, description, price FROM (
  SELECT CAST(product_id AS VARCHAR) AS id,
         arg_min_null(product_name, (-price, ts, "partition", "offset")) AS description,
         max(price) AS price
  FROM as_of GROUP BY product_id
)
"""

SUMMARY_OF_SALESMAN_101 = f"SELECT * FROM ({SUMMARY_AS_OF_HISTORY}) WHERE id = 101"

BOARD_OF_PRODUCT_501 = f"""
SELECT rank, price, salesman_id, salesman_name, product_id, product_name, rank = 1 AS first
FROM ({HISTORY_BOARD}) WHERE CAST(product_id AS VARCHAR) = '501'
"""

SALESMAN_RECORDS = _BASE + """
SELECT key, kind, CASE WHEN kind = 'upsert' THEN id END AS id, CASE WHEN kind = 'upsert' THEN name END AS name,
       "partition", "offset", ts AS "timestamp"
FROM dims WHERE topic = 'salesmen' AND key IS NOT NULL
"""

REKEYED_SALES = _BASE + """
SELECT "partition", "offset", CAST(salesman_id AS VARCHAR) AS key, salesman_id, product_id, price FROM sales
"""

DEDUPED_RECORDS = """
SELECT any_value(key) AS key, any_value(value) AS value, any_value(topic) AS topic, "partition", "offset",
       any_value(CAST("timestamp" AS TIMESTAMPTZ)) AS "timestamp", any_value("timestampType") AS "timestampType",
       count(*) AS repeats
FROM sale_topic GROUP BY "partition", "offset"
"""

DECODED_FIELDS = _BASE + """
SELECT "partition", "offset",
       CASE WHEN is_obj THEN sid END AS salesman_id, CASE WHEN is_obj THEN pid END AS product_id,
       CASE WHEN is_obj THEN price END AS price, value IS NOT NULL AND NOT is_obj AS corrupt
FROM sale_checked
"""

REJECTED = _BASE + """
SELECT 'sales' AS topic, "partition", "offset", reason, value FROM sale_status WHERE reason IS NOT NULL
UNION ALL
SELECT topic, "partition", "offset",
  CASE WHEN key IS NULL THEN 'null_key'
       WHEN NOT is_obj THEN 'bad_json'
       WHEN t_id IS NULL OR t_id = 'NULL' THEN 'missing_field'
       WHEN NOT (d_id = floor(d_id) AND d_id BETWEEN -9223372036854775808 AND 9223372036854775807) OR d_id IS NULL
            THEN 'bad_number'
       WHEN NOT (t_name IS NULL OR t_name IN ('NULL', 'VARCHAR')) THEN 'bad_type'
  END AS reason, value
FROM dim_fields
WHERE key IS NULL OR (value IS NOT NULL AND NOT (
  is_obj AND t_id IS NOT NULL AND t_id <> 'NULL' AND d_id = floor(d_id)
  AND d_id BETWEEN -9223372036854775808 AND 9223372036854775807 AND (t_name IS NULL OR t_name IN ('NULL', 'VARCHAR'))))
"""

AVERAGE_AT_WRITTEN_SCALE = _BASE + r"""
, scaled AS (
  SELECT e.salesman_id, e.price,
         greatest(0, length(regexp_extract(s.value, '"price"\s*:\s*"?\s*-?[0-9]*(?:\.([0-9]*))?', 1)) - coalesce(TRY_CAST(
           regexp_extract(s.value, '"price"\s*:\s*"?\s*-?[0-9]*(?:\.[0-9]*)?[eE]\+?(-?[0-9]+)', 1) AS INTEGER), 0)) AS scale
  FROM enriched e JOIN sale_fields s USING ("partition", "offset")
),
agg AS (
  SELECT salesman_id AS id, count(*) AS n, CAST(sum(price) * 100 AS HUGEINT) AS cents, CAST(max(scale) AS INTEGER) AS s
  FROM scaled GROUP BY salesman_id
),
units AS (
  SELECT id, n, s,
         CASE WHEN s <= 2 THEN cents ELSE cents * CAST(pow(10, s - 2) AS HUGEINT) END AS num,
         CASE WHEN s <= 2 THEN n * CAST(pow(10, 2 - s) AS HUGEINT) ELSE n END AS den
  FROM agg
),
rounded AS (
  SELECT id, n, s, num // den + CASE WHEN num % den > 0 THEN 1 ELSE 0 END AS u, CAST(pow(10, s) AS HUGEINT) AS one FROM units
)
SELECT id, n AS sales_count, s AS avg_scale,
       CASE WHEN u < 0 THEN '-' ELSE '' END || CAST(abs(u) // one AS VARCHAR)
         || CASE WHEN s > 0 THEN '.' || lpad(CAST(abs(u) % one AS VARCHAR), s, '0') ELSE '' END AS avg_amount_sales
FROM rounded
"""

PRODUCT_KEY_GROUPS = _BASE + """
SELECT id, count(*) AS n_keys, list(key ORDER BY key) AS keys, list(name ORDER BY key) AS names
FROM latest WHERE topic = 'products' GROUP BY id HAVING count(*) >= 2
"""

KEYED_LINES = r"""
WITH t AS (SELECT path, line_no, regexp_replace(line, '\r$', '') AS l FROM console_lines),
kept AS (SELECT * FROM t WHERE NOT regexp_matches(l, '^\s*$') AND NOT regexp_matches(l, '^\s*#'))
SELECT path, line_no, regexp_extract(path, '^console/([^/]+)/', 1) AS topic,
  CASE WHEN NOT regexp_matches(l, '^\s*\{') AND strpos(l, '|') > 0 THEN split_part(l, '|', 1) END AS key,
  CASE WHEN regexp_matches(l, '^\s*\{') THEN l
       WHEN strpos(l, '|') > 0 THEN substr(l, strpos(l, '|') + 1) END AS value,
  regexp_matches(l, '^\s*\{') OR strpos(l, '|') > 0 AS ok
FROM kept
"""

HISTORY_LEADERS = _BASE + """
SELECT CAST(product_id AS VARCHAR) AS id,
       arg_min_null(product_name, (price, ts, "partition", "offset")) AS description,
       min(price) AS price
FROM as_of GROUP BY product_id
"""

# The values the per-sale changelogs carry, as columns (the changelogs hold them as JSON).
HISTORY_RUNNING_SUMMARY = RUNNING_SUMMARY.replace("FROM enriched", "FROM as_of")
HISTORY_RUNNING_LEADER = RUNNING_LEADER.replace("FROM enriched", "FROM as_of")

# Query name -> reference SQL.
LEADER_PAGES = LEADER_REPORT.replace("SELECT row_number()", "SELECT (position - 1) // 100 + 1 AS page, * FROM (SELECT row_number()") + ")"

MONTHLY_PRODUCT_SALES = _BASE + """
, sold AS (
  SELECT product_id, CAST(date_trunc('month', ts) AS DATE) AS month, count(*) AS n, sum(price) AS total,
         arg_max_null(product_name, (ts, "partition", "offset")) AS description
  FROM as_of GROUP BY ALL
),
months AS (
  SELECT product_id, month FROM sold
  UNION
  SELECT product_id, CAST(month + INTERVAL 1 MONTH AS DATE) FROM sold WHERE month < (SELECT max(month) FROM sold)
)
SELECT m.product_id, m.month, CASE WHEN own.n IS NULL THEN before.description ELSE own.description END AS description,
       coalesce(own.n, 0) AS sales_count, coalesce(own.total, 0) AS total_amount_sales,
       coalesce(own.total, 0) - coalesce(before.total, 0) AS change_amount
FROM months m
LEFT JOIN sold own ON own.product_id = m.product_id AND own.month = m.month
LEFT JOIN sold before ON before.product_id = m.product_id AND before.month + INTERVAL 1 MONTH = m.month
"""

OFFSET_RANGES = """
WITH records AS (
  SELECT 'sales' AS topic, "partition", "offset" FROM sale_topic
  UNION ALL SELECT 'salesmen', "partition", "offset" FROM salesman_topic
  UNION ALL SELECT 'products', "partition", "offset" FROM product_topic
),
offsets AS (SELECT topic, "partition", "offset", count(*) AS n FROM records GROUP BY ALL),
runs AS (
  SELECT *, "offset" - row_number() OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS run FROM offsets
),
ranges AS (
  SELECT topic, "partition", min("offset") AS first_offset, max("offset") AS last_offset, sum(n) - count(*) AS repeats
  FROM runs GROUP BY topic, "partition", run
)
SELECT topic, "partition", first_offset, last_offset,
       first_offset - lag(last_offset) OVER (PARTITION BY topic, "partition" ORDER BY first_offset) - 1 AS missing_before,
       repeats
FROM ranges
"""

RESENT_SALES = _BASE + """
, ordered AS (
  SELECT *, lag(ts) OVER (PARTITION BY value ORDER BY ts, "partition", "offset") AS before
  FROM sale_status WHERE reason IS NULL
),
marked AS (SELECT *, coalesce(ts - before <= INTERVAL 3 SECOND, false) AS again FROM ordered),
runs AS (
  SELECT *, max(CASE WHEN NOT again THEN (ts, "partition", "offset") END) OVER (
    PARTITION BY value ORDER BY ts, "partition", "offset") AS began
  FROM marked
)
SELECT "partition", "offset", ts, sid, pid, price, began[2] AS first_partition, began[3] AS first_offset FROM runs WHERE again
"""

EARLY_SALES = _BASE + """
, first_upserts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY topic, key ORDER BY ts, "offset") AS n FROM live WHERE kind = 'upsert'
  ) WHERE n = 1
),
begins AS (SELECT topic, key, min(ts) AS began FROM live GROUP BY topic, key),
spans AS (
  SELECT topic, key, id, name, valid_from, valid_to, false AS early FROM versions WHERE kind = 'upsert'
  UNION ALL
  SELECT topic, key, id, name, TIMESTAMPTZ '0001-01-01 00:00:00+00', began, true FROM first_upserts JOIN begins USING (topic, key)
)
SELECT s."partition", s."offset", s.ts, m.id, p.id, m.name, p.name, s.price
FROM sales s
JOIN spans m ON m.topic = 'salesmen' AND m.key = CAST(s.salesman_id AS VARCHAR)
     AND s.ts >= m.valid_from AND (m.valid_to IS NULL OR s.ts < m.valid_to)
JOIN spans p ON p.topic = 'products' AND p.key = CAST(s.product_id AS VARCHAR)
     AND s.ts >= p.valid_from AND (p.valid_to IS NULL OR s.ts < p.valid_to)
WHERE m.early OR p.early
"""

MISTAKEN_PRICES = _BASE + """,
usual AS (
  SELECT product_id, price AS usual_price FROM (
    SELECT product_id, price, row_number() OVER (PARTITION BY product_id ORDER BY price) AS place,
           count(*) OVER (PARTITION BY product_id) AS sales
    FROM as_of
  ) WHERE place = (sales + 1) // 2
)
SELECT a."partition", a."offset", a.ts, a.salesman_id, a.product_id, a.price, u.usual_price
FROM as_of a JOIN usual u ON a.product_id = u.product_id
WHERE u.usual_price > 0 AND (CAST(a.price AS DECIMAL(36, 2)) * 10 < u.usual_price
                             OR a.price > CAST(u.usual_price AS DECIMAL(36, 2)) * 10)
"""

MONTHLY_STATEMENTS = _BASE + """,
arrivals AS (
  SELECT "partition", "offset",
         max(CAST("timestamp" AS TIMESTAMPTZ)) OVER (PARTITION BY "partition" ORDER BY "offset") AS arrived
  FROM sale_rec
),
months AS (
  SELECT a.salesman_id AS id, CAST(date_trunc('month', r.arrived) AS DATE) AS statement_month,
         CAST(date_trunc('month', a.ts) AS DATE) AS sales_month, a.price
  FROM as_of a JOIN arrivals r ON a."partition" = r."partition" AND a."offset" = r."offset"
)
SELECT id, statement_month, sales_month, count(*), CAST(sum(price) AS DECIMAL(28, 2)), sales_month < statement_month
FROM months GROUP BY id, statement_month, sales_month
"""

LOG_WITHOUT_DELETED_NAMES = _BASE + """,
salesman_spans AS (
  SELECT key, kind, id, name, ts AS valid_from, lead(ts) OVER (PARTITION BY key ORDER BY ts, "offset", "partition") AS valid_to,
         count(*) FILTER (WHERE kind = 'delete') OVER (
           PARTITION BY key ORDER BY ts DESC, "offset" DESC, "partition" DESC ROWS UNBOUNDED PRECEDING) > 0 AS erased
  FROM live WHERE topic = 'salesmen'
)
SELECT s."partition", s."offset", s.ts, m.id, p.id, CASE WHEN NOT m.erased THEN m.name END, p.name, s.price, m.erased
FROM sales s
JOIN salesman_spans m ON m.kind = 'upsert' AND m.key = CAST(s.salesman_id AS VARCHAR)
     AND s.ts >= m.valid_from AND (m.valid_to IS NULL OR s.ts < m.valid_to)
JOIN versions p ON p.topic = 'products' AND p.kind = 'upsert' AND p.key = CAST(s.product_id AS VARCHAR)
     AND s.ts >= p.valid_from AND (p.valid_to IS NULL OR s.ts < p.valid_to)
"""

BY_QUERY = {
    "mistaken_prices": MISTAKEN_PRICES,
    "salesman_statements": MONTHLY_STATEMENTS,
    "erase_deleted_salesmen": LOG_WITHOUT_DELETED_NAMES,
    "report_leaders_page": LEADER_PAGES,
    "monthly_product_sales": MONTHLY_PRODUCT_SALES,
    "topic_offset_ranges": OFFSET_RANGES,
    "resent_sales": RESENT_SALES,
    "recover_early_sales": EARLY_SALES,
    "scan_sales": SCAN_SALES,
    "skip_malformed": SKIP_MALFORMED,
    "latest_by_key": LATEST_SALESMEN,
    "scan_products": LATEST_PRODUCTS,
    "dimension_versions": SALESMAN_VERSIONS,
    "enrich_sales": ENRICHED_LATEST,
    "enrich_as_of": ENRICHED_AS_OF,
    "salesman_summary": SALESMAN_SUMMARY,
    "ceiling_average": PRODUCT_CEILING_AVERAGE,
    "latest_name": LATEST_NAME,
    "running_summary": RUNNING_SUMMARY,
    "running_leader": RUNNING_LEADER,
    "distinct_price_first": DISTINCT_PRICE_FIRST,
    "product_board": PRODUCT_BOARD,
    "product_board_desc": PRODUCT_BOARD_DESC,
    "product_leader": PRODUCT_LEADER,
    "unmatched_sales": UNMATCHED_SALES,
    "leader_changes": LEADER_CHANGES,
    "salesman_summary_as_of": SUMMARY_BEFORE_CUTOFF,
    "product_board_as_of": BOARD_BEFORE_CUTOFF,
    "incremental_summary_merge": SUMMARY_AS_OF_HISTORY,
    "incremental_board_merge": HISTORY_BOARD,
    "product_leader_desc": PRODUCT_LEADER_DESC,
    "report_leaders_desc": LEADER_REPORT_DESC,
    "report_summary_by_id": SUMMARY_OF_SALESMAN_101,
    "report_board_by_id": BOARD_OF_PRODUCT_501,
    "scan_salesmen": SALESMAN_RECORDS,
    "rekey_sales": REKEYED_SALES,
    "dedupe_replayed_records": DEDUPED_RECORDS,
    "json_decode": DECODED_FIELDS,
    "rejected_records": REJECTED,
    "average_at_written_scale": AVERAGE_AT_WRITTEN_SCALE,
    "product_key_groups": PRODUCT_KEY_GROUPS,
    "ingest_keyed_lines": KEYED_LINES,

    "report_summaries": SUMMARY_AS_OF_HISTORY,
    "materialize_summaries": SUMMARY_AS_OF_HISTORY,
    "materialize_leaders": HISTORY_LEADERS,
    "report_boards": HISTORY_BOARD,
    "backfill_from_history": HISTORY_BOARD,
    "report_leaders": LEADER_REPORT,
    "serve_reports": LEADER_REPORT,
}
