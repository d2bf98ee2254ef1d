"""Common table expressions shared by the DuckDB queries."""

TOKEN_PATTERN = r"'[^ \t\r\n]+'"
WHITESPACE_CHARS = "(' ' || chr(9) || chr(13) || chr(10))"

# Templates that take an SQL expression of type text.
PARSE_INTEGER = (
    "CASE WHEN regexp_full_match({0}, '-?[0-9]{{1,18}}') THEN CAST({0} AS BIGINT) END"
)
PARSE_DECIMAL = r"CASE WHEN regexp_full_match({0}, '-?[0-9]{{1,18}}(\.[0-9]+)?') THEN CAST({0} AS DOUBLE) END"
PARSE_DATE = """
CASE WHEN regexp_full_match({0}, '[0-9]{{4}}(-[0-9][0-9]?){{2}}') AND {0} >= '0001' THEN TRY_CAST({0} AS DATE) END
"""

_LINE_CLASSIFICATION_EXPRS = f"""
    regexp_extract_all(line_text, {TOKEN_PATTERN}) AS token,
    CASE WHEN starts_with(line_text, 'Id:') THEN 'Id:'
         WHEN token[1] IN ('ASIN:', 'title:', 'group:', 'salesrank:', 'similar:', 'categories:', 'reviews:')
              THEN token[1]
         WHEN regexp_matches(token[1], '^[0-9]') AND token[2] = 'cutomer:' THEN 'review'
         WHEN starts_with(token[1], '|') THEN 'path' END AS kind,
    nullif(trim(substr(line_text, strpos(line_text, ':') + 1), {WHITESPACE_CHARS}), '') AS rest"""

_HEADER_AGGREGATES = f"""
    max(token[2]) FILTER (kind = 'ASIN:') AS asin,
    max({PARSE_INTEGER.format("rest")}) FILTER (kind = 'Id:') AS product_id,
    count(*) FILTER (kind = 'group:') > 0 AS has_details,
    max(rest) FILTER (kind = 'title:') AS title,
    max(rest) FILTER (kind = 'group:') AS product_group,
    max({PARSE_INTEGER.format("token[2]")}) FILTER (kind = 'salesrank:') AS salesrank,
    max({PARSE_INTEGER.format("token[3]")}) FILTER (kind = 'reviews:') AS reviews_total,
    max({PARSE_INTEGER.format("token[5]")}) FILTER (kind = 'reviews:') AS reviews_downloaded,
    max({PARSE_DECIMAL.format("token[8]")}) FILTER (kind = 'reviews:') AS avg_rating,
    max({PARSE_INTEGER.format("token[2]")}) FILTER (kind = 'categories:') AS categories_declared,
    max({PARSE_INTEGER.format("token[2]")}) FILTER (kind = 'similar:') AS similar_declared,
    max(token[3:]) FILTER (kind = 'similar:') AS similar_asins"""

DUMP_CTE = rf"""
WITH classified AS (SELECT *, {_LINE_CLASSIFICATION_EXPRS} FROM dump_lines),
owned AS (
    SELECT *, max(line_no) FILTER (kind = 'Id:') OVER (PARTITION BY file_id ORDER BY line_no) AS first_line_no
    FROM classified
), record_lines AS (
    SELECT *, row_number() OVER (PARTITION BY file_id, first_line_no, kind ORDER BY line_no) AS nth
    FROM owned WHERE first_line_no IS NOT NULL
), headers AS (
    SELECT file_id, first_line_no, {_HEADER_AGGREGATES} FROM record_lines WHERE nth = 1 GROUP BY file_id, first_line_no
), records AS (
    SELECT *, row_number() OVER (PARTITION BY asin ORDER BY file_id, first_line_no) = 1 AS is_first
    FROM headers WHERE asin IS NOT NULL
), dump_products AS (
    SELECT * FROM records WHERE is_first
), dump_reviews AS (
    SELECT asin, nth AS review_seq, {PARSE_DATE.format("token[1]")} AS review_date, token[3] AS customer_id,
           {PARSE_INTEGER.format("token[5]")} AS rating,
           {PARSE_INTEGER.format("token[7]")} AS votes,
           {PARSE_INTEGER.format("token[9]")} AS helpful,
           is_first, is_first AND nth <= reviews_total AS is_counted, file_id
    FROM record_lines JOIN records USING (file_id, first_line_no) WHERE kind = 'review'
), dump_edges AS (
    SELECT asin, generate_subscripts(similar_asins, 1) AS similar_pos, unnest(similar_asins) AS similar_asin, is_first
    FROM records
), dump_paths AS (
    SELECT asin, nth AS path_pos, is_first,
           [trim(piece, {WHITESPACE_CHARS}) FOR piece IN string_split(line_text, '|') IF trim(piece, {WHITESPACE_CHARS}) <> ''] AS nodes
    FROM record_lines JOIN records USING (file_id, first_line_no) WHERE kind = 'path'
), dump_nodes AS (
    SELECT *, regexp_extract(node, '\[-?[0-9]{{1,18}}\]$') AS suffix
    FROM (SELECT *, generate_subscripts(nodes, 1) AS depth, unnest(nodes) AS node FROM dump_paths)
), dump_categories AS (
    SELECT asin, path_pos, depth, nullif(trim(left(node, len(node) - len(suffix)), {WHITESPACE_CHARS}), '') AS category_name,
           TRY_CAST(trim(suffix, '[]') AS BIGINT) AS category_id, is_first
    FROM dump_nodes
)"""

FETCHES_CTE = f"""
WITH texts AS (SELECT DISTINCT fetch_id, fetched_at, string_split(record_text, chr(10)) AS parts FROM record_feed),
split AS (SELECT fetch_id, fetched_at, generate_subscripts(parts, 1) AS line_no, unnest(parts) AS line_text FROM texts),
classified AS (SELECT *, {_LINE_CLASSIFICATION_EXPRS} FROM split),
firsts AS (SELECT * FROM classified QUALIFY row_number() OVER (PARTITION BY fetch_id, kind ORDER BY line_no) = 1),
headers AS (SELECT fetch_id, fetched_at, {_HEADER_AGGREGATES} FROM firsts GROUP BY fetch_id, fetched_at),
fetches AS (SELECT * FROM headers WHERE asin IS NOT NULL),
latest AS (
    SELECT * FROM fetches QUALIFY row_number() OVER (PARTITION BY asin ORDER BY fetched_at DESC, fetch_id DESC) = 1
)"""

EVENTS_CTE = "WITH feed_events AS (SELECT DISTINCT * FROM review_feed)"

LINKS_CTE = """
WITH RECURSIVE links AS (
    SELECT DISTINCT asin, similar_asin FROM similar_edges
    WHERE asin <> similar_asin AND asin IN (SELECT asin FROM products) AND similar_asin IN (SELECT asin FROM products)
), neighbours AS (
    SELECT asin, similar_asin FROM links UNION ALL SELECT similar_asin, asin FROM links
), ranked AS (
    SELECT * FROM products WHERE salesrank <> -1
)"""

AUDIENCES_CTE = """
audiences AS (SELECT DISTINCT asin, customer_id FROM reviews WHERE customer_id <> 'A0GUEST000000'),
audience_sizes AS (SELECT asin, count(*) AS size FROM audiences GROUP BY asin),
shared_customers AS (
    SELECT a.asin, b.asin AS other_asin, count(*) AS n_shared
    FROM audiences a JOIN audiences b USING (customer_id) WHERE a.asin <> b.asin GROUP BY ALL
)"""
