"""Reference SQL (DuckDB dialect) stating what the extract jobs return.

Each constant is one self-contained statement over views named after the
landed tables (``product_entries``, ``patent_entries``, ``exclusivity_entries``,
``releases``).  The test suite runs them next to the Spark jobs and compares
the rows.  They restate the rules independently: DuckDB's ``lpad`` truncates
and its ``concat`` skips nulls, so padding and key building are spelled out.
"""

from __future__ import annotations

from tildeflow.functions.text import UNICODE_WHITESPACE

_WS = "||".join(f"chr({ord(ch)})" for ch in UNICODE_WHITESPACE)
_WS_CLASS = "[" + "".join(f"\\x{{{ord(ch):x}}}" for ch in UNICODE_WHITESPACE) + "]"
_NAMESPACE_HEX = "bc2ddd3e90a158f5bdab29da875f6286"


def _clean(x: str) -> str:
    return f"(CASE WHEN {x} IS NULL OR {x} = '' THEN NULL ELSE trim({x}, {_WS}) END)"


def _pad(x: str, width: int) -> str:
    return f"(CASE WHEN length({x}) >= {width} THEN {x} ELSE lpad({x}, {width}, '0') END)"


def _date(x: str) -> str:
    compact = f"regexp_replace(trim({x}, {_WS}), '{_WS_CLASS}+', ' ', 'g')"
    return (
        f"(CASE WHEN regexp_matches({compact}, '^[A-Za-z]{{3}} [0-9]{{1,2}}, [0-9]{{4}}$') "
        f"AND NOT ends_with({compact}, ' 0000') THEN try_strptime({compact}, '%b %d, %Y')::DATE END)"
    )


def _uuid(x: str) -> str:
    h = f"sha1(unhex('{_NAMESPACE_HEX}') || encode({x}))"
    return (
        f"(substr({h},1,8) || '-' || substr({h},9,4) || '-5' || substr({h},14,3) || '-' || "
        f"translate(substr({h},17,1), '0123456789abcdef', '89ab89ab89ab89ab') || substr({h},18,3) || '-' || "
        f"substr({h},21,12))"
    )


def _flag(x: str, value: str) -> str:
    return f"coalesce(upper({_clean(x)}) = '{value}', false)"


_PRODUCTS_ALL = f"""
products_all AS (
  SELECT *, {_uuid('source_id')} AS product_uuid FROM (
    SELECT *, application_number || product_number || marketing_status AS source_id FROM (
      SELECT release_id, source_file, line_no,
        {_clean('ingredient')} AS ingredient,
        {_clean('trade_name')} AS trade_name,
        {_clean('applicant')} AS applicant_short,
        {_clean('strength')} AS strength,
        {_pad(_clean('appl_no'), 6)} AS application_number,
        {_pad(_clean('product_no'), 3)} AS product_number,
        {_clean('te_code')} AS te_code,
        {_date('approval_date')} AS approval_date,
        {_flag('rld', 'YES')} AS is_rld,
        CASE WHEN lower(source_file) = 'products.txt' THEN {_clean('type')}
             WHEN contains(lower(source_file), 'otc') THEN 'OTC'
             WHEN contains(lower(source_file), 'disc') THEN 'DISCN'
             ELSE 'RX' END AS marketing_status
      FROM product_entries)))"""

_PRODUCTS = "products AS (SELECT * FROM products_all WHERE source_id IS NOT NULL AND source_id <> '')"

_PATENTS_ALL = f"""
patents_all AS (
  SELECT release_id, source_file, line_no,
    {_pad(_clean('appl_no'), 6)} AS application_number,
    {_pad(_clean('product_no'), 3)} AS product_number,
    {_clean('patent_no')} AS patent_number,
    {_date('patent_expire_date_text')} AS patent_expiry_date,
    {_flag('drug_substance_flag', 'Y')} AS is_drug_substance,
    {_flag('drug_product_flag', 'Y')} AS is_drug_product,
    {_clean('patent_use_code')} AS patent_use_code,
    {_flag('delist_flag', 'Y')} AS is_delisted,
    {_date('submission_date')} AS submission_date
  FROM patent_entries)"""

_PATENTS = "patents AS (SELECT * FROM patents_all WHERE application_number IS NOT NULL AND patent_number IS NOT NULL)"

_EXCLUSIVITY_ALL = f"""
exclusivity_all AS (
  SELECT release_id, source_file, line_no,
    {_pad(_clean('appl_no'), 6)} AS application_number,
    {_pad(_clean('product_no'), 3)} AS product_number,
    {_clean('exclusivity_code')} AS exclusivity_code,
    {_date('exclusivity_date')} AS exclusivity_end_date
  FROM exclusivity_entries)"""

_EXCLUSIVITY = (
    "exclusivity AS (SELECT * FROM exclusivity_all "
    "WHERE application_number IS NOT NULL AND exclusivity_code IS NOT NULL)"
)

CONFORMED_CTES = _CONFORMED = "WITH " + ",\n".join([_PRODUCTS_ALL, _PRODUCTS, _PATENTS_ALL, _PATENTS, _EXCLUSIVITY_ALL, _EXCLUSIVITY])

_PRODUCT_COLS = (
    "ingredient, trade_name, applicant_short, strength, application_number, product_number, te_code, "
    "approval_date, is_rld, marketing_status, source_id, product_uuid"
)

_GOLD = f"""
SELECT p.release_id, {', '.join('p.' + c.strip() for c in _PRODUCT_COLS.split(','))},
  p.trade_name || ' ' || p.ingredient AS search_vector_text,
  t.patent_number, t.patent_expiry_date, t.is_drug_substance, t.is_drug_product, t.patent_use_code,
  t.is_delisted, t.submission_date, e.exclusivity_code, e.exclusivity_end_date
FROM {{products}} p
LEFT JOIN patents t ON t.release_id = p.release_id AND t.application_number = p.application_number
  AND t.product_number = p.product_number
LEFT JOIN exclusivity e ON e.release_id = p.release_id AND e.application_number = p.application_number
  AND e.product_number = p.product_number"""

SILVER_PRODUCTS_SQL = f"{_CONFORMED}\nSELECT release_id, source_file, line_no, {_PRODUCT_COLS} FROM products"

SILVER_PATENTS_SQL = f"{_CONFORMED}\nSELECT * FROM patents"

SILVER_EXCLUSIVITY_SQL = f"{_CONFORMED}\nSELECT * FROM exclusivity"

ACTIVE_PRODUCTS_SQL = (
    f"{_CONFORMED}\nSELECT release_id, source_file, line_no, {_PRODUCT_COLS} FROM products "
    "WHERE marketing_status <> 'DISCN'"
)

GOLD_VIEW_SQL = _CONFORMED + _GOLD.format(products="(SELECT * FROM products WHERE marketing_status <> 'DISCN')")

GOLD_WITH_DISCONTINUED_SQL = _CONFORMED + _GOLD.format(products="products")

JOIN_PATENTS_SQL = f"""{_CONFORMED}
SELECT p.release_id, {', '.join('p.' + c.strip() for c in _PRODUCT_COLS.split(','))},
  t.patent_number, t.patent_expiry_date, t.is_drug_substance, t.is_drug_product, t.patent_use_code,
  t.is_delisted, t.submission_date
FROM products p
LEFT JOIN patents t ON t.release_id = p.release_id AND t.application_number = p.application_number
  AND t.product_number = p.product_number
WHERE p.marketing_status <> 'DISCN'"""

PARSE_LISTING_DATES_SQL = f"""
SELECT 'product_entries' AS table_name, release_id, source_file, line_no, 'approval_date' AS field,
  approval_date AS raw, {_date('approval_date')} AS parsed FROM product_entries
UNION ALL
SELECT 'patent_entries', release_id, source_file, line_no, 'patent_expire_date_text',
  patent_expire_date_text, {_date('patent_expire_date_text')} FROM patent_entries
UNION ALL
SELECT 'patent_entries', release_id, source_file, line_no, 'submission_date',
  submission_date, {_date('submission_date')} FROM patent_entries
UNION ALL
SELECT 'exclusivity_entries', release_id, source_file, line_no, 'exclusivity_date',
  exclusivity_date, {_date('exclusivity_date')} FROM exclusivity_entries"""

PRODUCT_IDENTITY_SQL = f"""{_CONFORMED}
SELECT source_id, any_value(product_uuid) AS product_uuid, count(*) AS product_rows FROM products GROUP BY source_id"""

PRODUCT_KEY_REJECTS_SQL = f"""{_CONFORMED}
SELECT release_id, source_file, line_no,
  CASE WHEN application_number IS NULL THEN 'application' WHEN product_number IS NULL THEN 'product'
       WHEN marketing_status IS NULL THEN 'status' END AS reason
FROM products_all WHERE source_id IS NULL OR source_id = ''"""

PATENT_KEY_REJECTS_SQL = f"""{_CONFORMED}
SELECT release_id, source_file, line_no,
  CASE WHEN application_number IS NULL THEN 'application' ELSE 'patent' END AS reason
FROM patents_all WHERE application_number IS NULL OR patent_number IS NULL"""

EXCLUSIVITY_KEY_REJECTS_SQL = f"""{_CONFORMED}
SELECT release_id, source_file, line_no,
  CASE WHEN application_number IS NULL THEN 'application' ELSE 'code' END AS reason
FROM exclusivity_all WHERE application_number IS NULL OR exclusivity_code IS NULL"""


def _violations(cols: list[str]) -> str:
    parts = ", ".join(f"CASE WHEN {c} IS NULL THEN '{c}' END" for c in cols)
    return f"array_to_string(list_filter([{parts}], lambda x: x IS NOT NULL), ',')"


_PRODUCT_REQ = [
    "ingredient", "trade_name", "applicant_short", "strength", "application_number", "product_number",
    "is_rld", "marketing_status", "source_id", "product_uuid",
]
_PATENT_REQ = ["application_number", "product_number", "patent_number", "is_drug_substance", "is_drug_product",
               "is_delisted"]
_EXCL_REQ = ["application_number", "product_number", "exclusivity_code"]

SILVER_VIOLATIONS_SQL = f"""{_CONFORMED}
SELECT * FROM (
  SELECT 'products' AS table_name, release_id, source_file, line_no, {_violations(_PRODUCT_REQ)} AS violations
  FROM products
  UNION ALL
  SELECT 'patents', release_id, source_file, line_no, {_violations(_PATENT_REQ)} FROM patents
  UNION ALL
  SELECT 'exclusivity', release_id, source_file, line_no, {_violations(_EXCL_REQ)} FROM exclusivity
) WHERE violations <> ''"""

GOLD_VIOLATIONS_SQL = f"""{_CONFORMED},
gold AS ({_GOLD.format(products="(SELECT * FROM products WHERE marketing_status <> 'DISCN')")})
SELECT * FROM (
  SELECT release_id, source_id, patent_number, exclusivity_code,
    {_violations(_PRODUCT_REQ[:8] + ['source_id', 'product_uuid', 'search_vector_text'])} AS violations
  FROM gold) WHERE violations <> ''"""

_ACTIVE_GOLD = _GOLD.format(products="(SELECT * FROM products WHERE marketing_status <> 'DISCN')")

PROTECTION_END_DATES_SQL = f"""{_CONFORMED},
gold AS ({_ACTIVE_GOLD})
SELECT release_id, source_id, any_value(application_number) AS application_number,
  any_value(product_number) AS product_number, max(patent_expiry_date) AS last_patent_expiry,
  max(exclusivity_end_date) AS last_exclusivity_end,
  CASE WHEN max(patent_expiry_date) IS NULL THEN max(exclusivity_end_date)
       WHEN max(exclusivity_end_date) IS NULL THEN max(patent_expiry_date)
       ELSE greatest(max(patent_expiry_date), max(exclusivity_end_date)) END AS protection_end
FROM gold GROUP BY release_id, source_id"""

PATENT_EXPIRY_CALENDAR_SQL = f"""{_CONFORMED}
SELECT release_id, date_trunc('month', patent_expiry_date)::DATE AS expiry_month, count(*) AS patent_rows,
  count(DISTINCT patent_number) AS distinct_patents,
  count(DISTINCT [application_number, product_number]) FILTER (WHERE product_number IS NOT NULL)
    AS distinct_products
FROM patents WHERE patent_expiry_date IS NOT NULL GROUP BY ALL"""

UNPROTECTED_PRODUCTS_SQL = f"""{_CONFORMED},
gold AS ({_ACTIVE_GOLD})
SELECT release_id, source_id, product_uuid, trade_name, ingredient FROM gold
WHERE patent_number IS NULL AND exclusivity_code IS NULL"""

_ORPHANS = """{_CONFORMED}
SELECT x.release_id, x.source_file, x.line_no, x.application_number, x.product_number, x.{col}
FROM {table} x WHERE NOT EXISTS (
  SELECT 1 FROM products p WHERE p.release_id = x.release_id AND p.application_number = x.application_number
    AND p.product_number = x.product_number)"""

ORPHAN_PATENTS_SQL = _ORPHANS.format(_CONFORMED=_CONFORMED, table="patents", col="patent_number")

ORPHAN_EXCLUSIVITIES_SQL = _ORPHANS.format(_CONFORMED=_CONFORMED, table="exclusivity", col="exclusivity_code")

APPLICANT_PORTFOLIO_SQL = f"""{_CONFORMED},
patented AS (SELECT DISTINCT release_id, application_number, product_number, 1 AS has FROM patents)
SELECT p.release_id, p.applicant_short, count(*) AS product_rows,
  count(DISTINCT [p.application_number, p.product_number]) AS products,
  count(DISTINCT [p.application_number, p.product_number]) FILTER (WHERE p.marketing_status <> 'DISCN') AS marketed,
  count(DISTINCT [p.application_number, p.product_number]) FILTER (WHERE k.has = 1) AS patented
FROM products p LEFT JOIN patented k ON k.release_id = p.release_id
  AND k.application_number = p.application_number AND k.product_number = p.product_number
GROUP BY p.release_id, p.applicant_short"""

INGREDIENT_COVERAGE_SQL = f"""{_CONFORMED},
ip AS (SELECT release_id, upper(ingredient) AS ingredient_key, application_number, product_number, applicant_short
       FROM products WHERE ingredient IS NOT NULL),
counts AS (SELECT release_id, ingredient_key, count(DISTINCT [application_number, product_number]) AS products,
           count(DISTINCT applicant_short) AS applicants FROM ip GROUP BY ALL),
pats AS (SELECT k.release_id, k.ingredient_key, count(DISTINCT t.patent_number) AS patents
         FROM (SELECT DISTINCT release_id, ingredient_key, application_number, product_number FROM ip) k
         JOIN patents t ON t.release_id = k.release_id AND t.application_number = k.application_number
           AND t.product_number = k.product_number GROUP BY ALL)
SELECT c.release_id, c.ingredient_key, c.products, c.applicants, coalesce(p.patents, 0) AS patents
FROM counts c LEFT JOIN pats p ON p.release_id = c.release_id AND p.ingredient_key = c.ingredient_key"""

GOLD_FANOUT_TOP_SQL = f"""{_CONFORMED},
gold AS ({_ACTIVE_GOLD}),
counted AS (SELECT release_id, source_id, count(*) AS gold_rows FROM gold GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY release_id ORDER BY gold_rows DESC, source_id) AS rank
           FROM counted)
SELECT release_id, rank::INTEGER AS rank, source_id, gold_rows FROM ranked WHERE rank <= 10"""

_LISTING = (
    "ingredient, df_route, trade_name, applicant, strength, appl_type, appl_no, product_no, te_code, "
    "approval_date, rld, type, applicant_full_name"
)

DUPLICATE_LISTING_ROWS_SQL = f"""
SELECT release_id, source_file, min(line_no) AS first_line_no, appl_no, product_no,
  count(DISTINCT line_no) AS copies
FROM product_entries GROUP BY release_id, source_file, {_LISTING}
HAVING count(DISTINCT line_no) >= 2"""


def _conflicts(table: str, name: str, key: list[str]) -> str:
    text = " || '|' || ".join(f"coalesce({k}, '')" for k in key)
    return (
        f"SELECT '{name}' AS table_name, release_id, {text} AS key_text, count(*) AS rows FROM {table} "
        f"GROUP BY release_id, {', '.join(key)} HAVING count(*) >= 2"
    )


DECLARED_KEY_CONFLICTS_SQL = f"""{_CONFORMED}
{_conflicts('products', 'products', ['product_uuid'])}
UNION ALL {_conflicts('patents', 'patents', ['application_number', 'product_number', 'patent_number'])}
UNION ALL {_conflicts('exclusivity', 'exclusivity', ['application_number', 'product_number', 'exclusivity_code'])}"""

_NEXT = """nexts AS (
  SELECT release_id, lead(release_id) OVER w AS next_release_id, lead(landed_at) OVER w AS next_landed_at
  FROM releases WINDOW w AS (PARTITION BY registry ORDER BY published_at, release_id))"""

LATE_EXTRACT_ROWS_SQL = f"""WITH {_NEXT}
SELECT * FROM (
  SELECT 'product_entries' AS table_name, e.release_id, e.source_file, e.line_no, e.extracted_at, n.next_release_id
  FROM product_entries e JOIN nexts n USING (release_id) WHERE e.extracted_at > n.next_landed_at
  UNION ALL
  SELECT 'patent_entries', e.release_id, e.source_file, e.line_no, e.extracted_at, n.next_release_id
  FROM patent_entries e JOIN nexts n USING (release_id) WHERE e.extracted_at > n.next_landed_at
  UNION ALL
  SELECT 'exclusivity_entries', e.release_id, e.source_file, e.line_no, e.extracted_at, n.next_release_id
  FROM exclusivity_entries e JOIN nexts n USING (release_id) WHERE e.extracted_at > n.next_landed_at)"""

SEARCH_PRODUCTS_SQL = f"""{_CONFORMED}
SELECT DISTINCT release_id, source_id, product_uuid, trade_name || ' ' || ingredient AS search_vector_text
FROM products WHERE trade_name IS NOT NULL AND ingredient IS NOT NULL
  AND contains(lower(trade_name || ' ' || ingredient), 'pril')"""

DELISTED_PATENTS_SQL = f"""{_CONFORMED}
SELECT DISTINCT t.release_id, t.application_number, t.product_number, t.patent_number,
  EXISTS (SELECT 1 FROM products p WHERE p.release_id = t.release_id
          AND p.application_number = t.application_number AND p.product_number = t.product_number) AS product_listed
FROM patents t WHERE t.is_delisted"""

LATEST_GOLD_PER_REGISTRY_SQL = f"""{_CONFORMED},
gold AS ({_ACTIVE_GOLD}),
latest AS (SELECT registry, release_id FROM (
  SELECT registry, release_id, row_number() OVER (PARTITION BY registry ORDER BY published_at DESC, release_id DESC) AS r
  FROM releases WHERE delivery = 'extract') WHERE r = 1)
SELECT l.registry, g.* FROM gold g JOIN latest l USING (release_id)"""

_PAIRS = """rel AS (
  SELECT registry, release_id,
    lag(release_id) OVER (PARTITION BY registry ORDER BY published_at, release_id) AS previous_release_id
  FROM releases WHERE delivery = 'extract'),
pairs AS (SELECT * FROM rel WHERE previous_release_id IS NOT NULL)"""

RELEASE_PRODUCT_DIFF_SQL = f"""{_CONFORMED}, {_PAIRS},
st AS (SELECT release_id, application_number, product_number,
         list_sort(list_distinct(list(marketing_status))) AS s FROM products GROUP BY ALL),
cur AS (SELECT p.registry, p.release_id, p.previous_release_id, st.application_number, st.product_number, st.s
        FROM pairs p JOIN st ON st.release_id = p.release_id),
prv AS (SELECT p.registry, p.release_id, p.previous_release_id, st.application_number, st.product_number, st.s
        FROM pairs p JOIN st ON st.release_id = p.previous_release_id)
SELECT coalesce(c.registry, v.registry) AS registry, coalesce(c.release_id, v.release_id) AS release_id,
  coalesce(c.previous_release_id, v.previous_release_id) AS previous_release_id,
  coalesce(c.application_number, v.application_number) AS application_number,
  coalesce(c.product_number, v.product_number) AS product_number,
  CASE WHEN v.s IS NULL THEN 'added' WHEN c.s IS NULL THEN 'removed' ELSE 'status_changed' END AS change
FROM cur c FULL JOIN prv v ON c.release_id = v.release_id AND c.application_number = v.application_number
  AND c.product_number = v.product_number
WHERE v.s IS NULL OR c.s IS NULL OR c.s <> v.s"""

PRODUCT_UUID_LINEAGE_SQL = f"""{_CONFORMED}, {_PAIRS},
ids AS (SELECT DISTINCT release_id, application_number, product_number, product_uuid, marketing_status FROM products),
cur AS (SELECT p.registry, p.release_id, p.previous_release_id, i.* EXCLUDE (release_id)
        FROM pairs p JOIN ids i ON i.release_id = p.release_id),
prv AS (SELECT p.registry, p.release_id, p.previous_release_id, i.* EXCLUDE (release_id)
        FROM pairs p JOIN ids i ON i.release_id = p.previous_release_id),
new_only AS (SELECT * FROM cur c WHERE NOT EXISTS (SELECT 1 FROM prv v WHERE v.release_id = c.release_id
  AND v.application_number = c.application_number AND v.product_number = c.product_number
  AND v.product_uuid = c.product_uuid)),
old_only AS (SELECT * FROM prv v WHERE NOT EXISTS (SELECT 1 FROM cur c WHERE v.release_id = c.release_id
  AND v.application_number = c.application_number AND v.product_number = c.product_number
  AND v.product_uuid = c.product_uuid))
SELECT o.registry, o.release_id, o.previous_release_id, o.application_number, o.product_number,
  o.product_uuid AS old_uuid, o.marketing_status AS old_status, n.product_uuid AS new_uuid,
  n.marketing_status AS new_status
FROM old_only o JOIN new_only n ON o.release_id = n.release_id AND o.application_number = n.application_number
  AND o.product_number = n.product_number"""

PRODUCT_HISTORY_UPSERT_SQL = f"""{_CONFORMED},
rel AS (SELECT registry, release_id, published_at FROM releases WHERE delivery = 'extract'),
latest AS (SELECT registry, arg_max(release_id, {{'p': published_at, 'r': release_id}}) AS latest_id
           FROM rel GROUP BY registry),
seen AS (SELECT DISTINCT r.registry, p.product_uuid, p.source_id, r.release_id, r.published_at
         FROM products p JOIN rel r USING (release_id))
SELECT s.registry, s.product_uuid, any_value(s.source_id) AS source_id,
  arg_min(s.release_id, {{'p': s.published_at, 'r': s.release_id}}) AS first_release_id,
  arg_max(s.release_id, {{'p': s.published_at, 'r': s.release_id}}) AS last_release_id,
  count(DISTINCT s.release_id) AS release_count,
  arg_max(s.release_id, {{'p': s.published_at, 'r': s.release_id}}) = any_value(l.latest_id) AS is_current
FROM seen s JOIN latest l USING (registry) GROUP BY s.registry, s.product_uuid"""

PATENT_HISTORY_UPSERT_SQL = f"""{_CONFORMED},
rel AS (SELECT registry, release_id, published_at FROM releases WHERE delivery = 'extract'),
per_release AS (
  SELECT r.registry, t.application_number, t.product_number, t.patent_number, r.release_id, r.published_at,
    max(t.patent_expiry_date) AS expiry
  FROM patents t JOIN rel r USING (release_id) WHERE t.product_number IS NOT NULL GROUP BY ALL)
SELECT registry, application_number, product_number, patent_number,
  arg_min(release_id, {{'p': published_at, 'r': release_id}}) AS first_release_id,
  arg_max(release_id, {{'p': published_at, 'r': release_id}}) AS last_release_id,
  count(DISTINCT release_id) AS release_count,
  arg_max_null(expiry, {{'p': published_at, 'r': release_id}}) AS last_expiry_date
FROM per_release GROUP BY registry, application_number, product_number, patent_number"""

QUARANTINE_SUMMARY_SQL = f"""
SELECT release_id, table_name, violations, count(*) AS rows
FROM ({SILVER_VIOLATIONS_SQL}) GROUP BY release_id, table_name, violations"""

APPLICANT_NAME_VARIANTS_SQL = f"""
WITH pairs AS (
  SELECT release_id, {_clean('applicant')} AS short, {_clean('applicant_full_name')} AS full_name
  FROM product_entries),
named AS (SELECT * FROM pairs WHERE short IS NOT NULL AND full_name IS NOT NULL)
SELECT * FROM (
  SELECT release_id, 'short' AS kind, short AS name, count(DISTINCT full_name) AS variants FROM named GROUP BY ALL
  UNION ALL
  SELECT release_id, 'full', full_name, count(DISTINCT short) FROM named GROUP BY ALL)
WHERE variants >= 2"""

PROTECTION_END_CHANGES_SQL = f"""{_CONFORMED}, {_PAIRS},
gold AS (SELECT p.release_id, p.application_number, p.product_number, t.patent_number, x.exclusivity_code,
    greatest(t.patent_expiry_date, x.exclusivity_end_date) AS protected_to
  FROM products p LEFT JOIN patents t USING (release_id, application_number, product_number)
  LEFT JOIN exclusivity x USING (release_id, application_number, product_number) WHERE p.marketing_status <> 'DISCN'),
ends AS (SELECT release_id, application_number, product_number, max(protected_to) AS protected_to,
    coalesce(list(DISTINCT patent_number) FILTER (patent_number IS NOT NULL), []) AS numbers,
    coalesce(list(DISTINCT exclusivity_code) FILTER (exclusivity_code IS NOT NULL), []) AS codes
  FROM gold GROUP BY ALL)
SELECT r.registry, r.release_id, r.previous_release_id, c.application_number, c.product_number,
  v.protected_to AS previous_end, c.protected_to AS current_end,
  date_diff('day', v.protected_to, c.protected_to) AS days_moved,
  len(list_filter(c.numbers, lambda n: NOT list_contains(v.numbers, n))) AS added_patents,
  len(list_filter(c.codes, lambda n: NOT list_contains(v.codes, n))) AS added_exclusivities
FROM pairs r JOIN ends c ON c.release_id = r.release_id JOIN ends v ON v.release_id = r.previous_release_id
  AND v.application_number = c.application_number AND v.product_number = c.product_number
WHERE v.protected_to IS DISTINCT FROM c.protected_to"""

USE_PATENT_ONLY_PRODUCTS_SQL = f"""{_CONFORMED},
live AS (SELECT t.* FROM patents t JOIN releases r USING (release_id)
  WHERE (t.patent_expiry_date IS NULL OR t.patent_expiry_date >= CAST(r.published_at AS DATE))
    AND (t.release_id, t.application_number, t.product_number) IN
      (SELECT (release_id, application_number, product_number) FROM products WHERE marketing_status <> 'DISCN'))
SELECT release_id, application_number, product_number, count(DISTINCT patent_number) AS patents,
  string_agg(DISTINCT nullif(patent_use_code, ''), ',' ORDER BY nullif(patent_use_code, '')) AS use_codes,
  max(patent_expiry_date) AS last_expiry
FROM live GROUP BY ALL
HAVING NOT bool_or(is_drug_substance OR is_drug_product)
  AND count(DISTINCT patent_number) = count(DISTINCT patent_number) FILTER (patent_use_code <> '')"""


def _profile(table: str) -> str:
    code = f"nullif(trim(value, {_WS}), '')"
    return f"""SELECT '{table}' AS table_name, release_id, field, count(*) AS rows, count(*) - count(value) AS nulls,
  count(*) FILTER (value IS NOT NULL AND {code} IS NULL) AS blanks, count(DISTINCT value) AS distinct_values,
  max(length(value)) AS max_length, coalesce(bool_and(regexp_full_match({code}, '[0-9]+')), false) AS all_digits,
  count(*) FILTER (regexp_full_match({code}, '0[0-9]+')) AS zero_led
FROM {table} UNPIVOT INCLUDE NULLS (value FOR field IN (COLUMNS(* EXCLUDE (release_id, source_file, line_no, extracted_at))))
GROUP BY ALL"""


FIELD_PROFILE_SQL = " UNION ALL ".join(map(_profile, ["product_entries", "patent_entries", "exclusivity_entries"]))

_OWN_FIELDS = f"""own AS (SELECT DISTINCT release_id, source_file, line_no, {_clean('appl_type')} AS appl_type,
  upper({_clean('df_route')}) AS df_route FROM product_entries),
marketed AS (SELECT * FROM products JOIN own USING (release_id, source_file, line_no) WHERE marketing_status <> 'DISCN')"""

OFF_PATENT_WITHOUT_GENERIC_SQL = f"""{_CONFORMED}, {_OWN_FIELDS},
named AS (SELECT release_id, application_number, product_number, upper(ingredient) AS ingredient, df_route, upper(appl_type) AS kind
  FROM marketed WHERE ingredient IS NOT NULL AND df_route IS NOT NULL),
ends AS (SELECT release_id, application_number, product_number, patent_expiry_date AS d FROM patents
  UNION ALL SELECT release_id, application_number, product_number, exclusivity_end_date FROM exclusivity)
SELECT DISTINCT o.release_id, o.application_number, o.product_number, o.ingredient, o.df_route,
  (SELECT max(d) FROM ends e WHERE e.release_id = o.release_id AND e.application_number = o.application_number
    AND e.product_number = o.product_number) AS last_protection_end
FROM named o JOIN releases r USING (release_id)
WHERE o.kind = 'N'
  AND NOT EXISTS (SELECT 1 FROM named g WHERE g.kind = 'A' AND g.release_id = o.release_id AND g.ingredient = o.ingredient
    AND g.df_route = o.df_route)
  AND NOT EXISTS (SELECT 1 FROM ends e WHERE e.release_id = o.release_id AND e.application_number = o.application_number
    AND e.product_number = o.product_number AND (e.d IS NULL OR e.d >= CAST(r.published_at AS DATE)))"""

EQUIVALENT_PRODUCT_GROUPS_SQL = f"""{_CONFORMED}, {_OWN_FIELDS},
rated AS (SELECT release_id, upper(ingredient) AS ingredient, df_route, upper(strength) AS strength, upper(te_code) AS te_code,
  application_number, product_number, applicant_short, is_rld FROM marketed),
groups AS (SELECT release_id, ingredient, df_route, strength, te_code, count(DISTINCT (application_number, product_number)) AS products,
  count(DISTINCT applicant_short) AS applicants, bool_or(is_rld) AS has_reference FROM rated GROUP BY ALL)
SELECT DISTINCT release_id, ingredient, df_route, strength, te_code, application_number, product_number, products, applicants, has_reference
FROM rated JOIN groups USING (release_id, ingredient, df_route, strength, te_code) WHERE starts_with(te_code, 'A')"""

_VIEW_COLUMNS = (
    f"{_PRODUCT_COLS}, search_vector_text, patent_number, patent_expiry_date, is_drug_substance, is_drug_product, "
    "patent_use_code, is_delisted, submission_date, exclusivity_code, exclusivity_end_date"
)

ENRICHED_VIEW_CHANGES_SQL = f"""{_CONFORMED}, {_PAIRS},
gold AS ({_ACTIVE_GOLD}),
numbered AS (SELECT *, row_number() OVER (PARTITION BY {_VIEW_COLUMNS}, release_id) AS copy FROM gold),
inserted AS (SELECT registry, rel.release_id, previous_release_id, {_VIEW_COLUMNS}, copy FROM numbered JOIN rel USING (release_id)),
held AS (SELECT registry, p.release_id, previous_release_id, {_VIEW_COLUMNS}, copy FROM numbered n JOIN pairs p
  ON n.release_id = p.previous_release_id),
changes AS (SELECT 'insert' AS change, * FROM (FROM inserted EXCEPT FROM held)
  UNION ALL SELECT 'delete', * FROM (FROM held EXCEPT FROM inserted))
SELECT registry, release_id, previous_release_id, change, count(*) AS copies, {_VIEW_COLUMNS} FROM changes GROUP BY ALL"""
