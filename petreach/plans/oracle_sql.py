"""Reference SQL for the jobs, in plain DuckDB dialect over views named after the tables.

Each constant states what one job returns, written the straightforward way
(per-row joins, ROW_NUMBER top-1, MAX-then-compare) so that comparing it with
the Spark job also checks the job's rewrites.  The rule tables are spliced in
from ``petreach.config`` so both sides share one source of constants.
"""

from __future__ import annotations

from petreach.config import DEFAULT_RULES as R
from petreach.functions.text import WHITESPACE


def _q(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


def _in(values) -> str:
    return "(" + ", ".join(_q(v) for v in values) + ")"


def _case(expr: str, mapping: dict, default: str = "NULL") -> str:
    whens = " ".join(f"WHEN {_q(k)} THEN {_q(v) if isinstance(v, str) else v}" for k, v in mapping.items())
    return f"CASE {expr} {whens} ELSE {default} END"


WS = "(" + " || ".join(f"chr({ord(c)})" for c in WHITESPACE) + ")"


def STRIP(x: str) -> str:
    return f"trim({x}, {WS})"


def NORM_EMAIL(x: str) -> str:
    return f"lower({STRIP(x)})"


def INITCAP_SEG(x: str) -> str:
    parts = f"string_split(replace({STRIP(x)}, '_', ' '), ' ')"
    return f"array_to_string(list_transform({parts}, lambda w: upper(w[1:1]) || lower(w[2:])), ' ')"


def DOUBLE_ID(x: str) -> str:
    return (
        f"CASE WHEN {x} IS NULL OR isnan({x}) THEN NULL WHEN {x} = floor({x}) "
        f"THEN CAST(CAST({x} AS HUGEINT) AS VARCHAR) ELSE CAST({x} AS VARCHAR) END"
    )


EXEMPT = _in(R.exempt_templates)
EXCLUDED = _in(R.excluded_categories)
MSG_CUTOFF = "TIMESTAMP '2025-06-23 00:00:00'"
BUY_CUTOFF = "TIMESTAMP '2024-06-30 00:00:00'"
MONTH = "'202506'"
TARGET = 400

LABEL_CASE = (
    "CASE WHEN segment = 'Abandoned Product' THEN 'Abandoned Product' "
    "WHEN segment = 'Price Drop Sku' THEN 'Price Drop Sku' "
    "WHEN recency_category IS NOT NULL THEN 'Recency' "
    "WHEN segment = 'Recommended Product' THEN 'Recommended Product' "
    "WHEN segment = 'Major Sku' THEN 'Major Sku' "
    "WHEN segment = 'Affinity Product' THEN 'Affinity Product' "
    "WHEN behavior_category IS NOT NULL THEN 'Behavior' ELSE 'Generic' END"
)

CTE_ELIGIBLE = f"""eligible AS (
  SELECT min(CAST(customer_id AS VARCHAR)) AS customer_id, {NORM_EMAIL('email')} AS email
  FROM identities
  WHERE email IS NOT NULL
    AND customer_id IN (SELECT customer_id FROM profiles WHERE customer_doa IS NOT NULL)
  GROUP BY 2)"""

CTE_IDMAP = f"""idmap AS (
  SELECT CAST(customer_id AS VARCHAR) AS customer_id, min({NORM_EMAIL('email')}) AS email
  FROM identities GROUP BY 1)"""

CTE_SIG = f"""sig AS (
  SELECT {DOUBLE_ID('customer_id')} AS cid, ah_category, recency_score, behavior_score
  FROM category_signals)"""


def _cte_top(kind: str) -> str:
    score = f"{kind}_score"
    return f"""top_{kind} AS (
  SELECT cid AS customer_id, ah_category, {score} FROM (
    SELECT cid, ah_category, {score},
           row_number() OVER (PARTITION BY cid ORDER BY {score} DESC, ah_category ASC) AS rn
    FROM sig
    WHERE cid IS NOT NULL AND {score} IS NOT NULL AND NOT isnan({score})
      AND ah_category IS NOT NULL AND ah_category NOT IN {EXCLUDED}) t
  WHERE rn = 1)"""


def _cte_email_best(kind: str) -> str:
    return f"""best_{kind} AS (
  SELECT email, ah_category, {kind}_score AS score FROM (
    SELECT m.email, t.ah_category, t.{kind}_score,
           row_number() OVER (PARTITION BY m.email ORDER BY t.{kind}_score DESC, t.ah_category ASC) AS rn
    FROM top_{kind} t JOIN idmap m ON m.customer_id = t.customer_id
    WHERE m.email IS NOT NULL) x
  WHERE rn = 1)"""


CTE_SIGNALS = ",\n".join(
    [CTE_IDMAP, CTE_SIG, _cte_top("recency"), _cte_top("behavior"), _cte_email_best("recency"), _cte_email_best("behavior")]
) + """,
signals AS (
  SELECT coalesce(r.email, b.email) AS email, r.ah_category AS recency_category, b.ah_category AS behavior_category
  FROM best_recency r FULL OUTER JOIN best_behavior b ON r.email = b.email)"""

RAW_RANK = _case("segment", R.raw_segment_ranks)
LABEL_RANK = _case("comms_label", R.label_ranks)

CTE_COLLAPSE = f"""seg_rows AS (
  SELECT {NORM_EMAIL('email')} AS email, {INITCAP_SEG('segment')} AS segment, sku, total_inventory
  FROM segment_candidates WHERE email IS NOT NULL),
collapsed AS (
  SELECT email, segment, sku, total_inventory FROM (
    SELECT *, row_number() OVER (PARTITION BY email
             ORDER BY {RAW_RANK} ASC, total_inventory DESC NULLS LAST, sku ASC NULLS LAST) AS rn
    FROM seg_rows) x
  WHERE rn = 1)"""

CTE_LABELED = f"""{CTE_ELIGIBLE},
{CTE_SIGNALS},
{CTE_COLLAPSE},
joined AS (
  SELECT e.customer_id, e.email, coalesce(c.segment, 'Generic') AS segment, c.sku, c.total_inventory,
         s.recency_category, s.behavior_category
  FROM eligible e LEFT JOIN collapsed c ON c.email = e.email LEFT JOIN signals s ON s.email = e.email),
labeled0 AS (SELECT *, {LABEL_CASE} AS comms_label FROM joined),
labeled AS (
  SELECT customer_id, email, segment, sku, total_inventory, recency_category, behavior_category, comms_label,
         CASE comms_label WHEN 'Recency' THEN recency_category WHEN 'Behavior' THEN behavior_category
              ELSE comms_label END AS comms_cohort,
         CAST({LABEL_RANK} AS INTEGER) AS priority_rank
  FROM labeled0)"""

CTE_CONTACTED = f"""contacted AS (
  SELECT CAST(customer_id AS VARCHAR) AS customer_id, max(sent_at) AS last_sent_at, count(*) AS messages
  FROM message_log
  WHERE sent_at >= {MSG_CUTOFF} AND customer_id IS NOT NULL
    AND (template_name IS NULL OR template_name NOT IN {EXEMPT})
  GROUP BY 1)"""

CTE_BUYERS = f"""buyers AS (
  SELECT DISTINCT CAST(customer_id AS VARCHAR) AS customer_id FROM order_lines
  WHERE line_item_status = 'Valid' AND customer_id IS NOT NULL AND created_at >= {BUY_CUTOFF})"""

CTE_SUPPRESSED = f"""{CTE_LABELED},
{CTE_CONTACTED},
suppressed AS (
  SELECT * FROM labeled l WHERE NOT EXISTS (SELECT 1 FROM contacted c WHERE c.customer_id = l.customer_id))"""


def _cte_capped(suppression_cte: str) -> str:
    return f"""{suppression_cte},
{CTE_BUYERS},
pool AS (SELECT * FROM suppressed s WHERE s.customer_id IN (SELECT customer_id FROM buyers)),
capped AS (SELECT * FROM pool WHERE priority_rank IS NOT NULL ORDER BY priority_rank, email LIMIT {TARGET})"""


CTE_CAPPED = _cte_capped(CTE_SUPPRESSED)

CTE_PRODUCT = """product AS (
  SELECT sku, product_id, title, handle FROM (
    SELECT v.sku, p.product_id, p.title, p.handle,
           row_number() OVER (PARTITION BY v.sku ORDER BY p.product_id) AS rn
    FROM variants v JOIN products p ON p.product_id = v.product_id) x
  WHERE rn = 1)"""

COUPON_CASE = (
    "CASE " + " ".join(f"WHEN contains(tags, {_q(n)}) THEN {_q(c)}" for n, c in R.coupon_rules)
    + f" ELSE {_q(R.default_coupon)} END"
)

CTE_COUPONS = f"""tag_min AS (
  SELECT CAST(customer_id AS VARCHAR) AS customer_id, min(tags) AS tags FROM customer_tags GROUP BY 1),
coupons AS (
  SELECT customer_id, tags, {COUPON_CASE} AS coupon FROM tag_min)"""

BANK_CASE = "CASE " + " ".join(f"WHEN contains(payment_card_issuer, {_q(b)}) THEN {_q(b)}" for b in R.bank_codes) + " END"
DELIVERY_CASE = _case("delivery_flag", R.delivery_copy, _q(R.default_delivery_copy))

CTE_CONTACT = f"""contact_cand AS (
  SELECT CAST(i.customer_id AS VARCHAR) AS customer_id, coalesce(i.crm_phone, i.phone) AS final_phone,
         i.delivery_flag, p.payment_card_issuer, pt.pet_name
  FROM identities i
  LEFT JOIN profiles p ON p.customer_id = i.customer_id
  LEFT JOIN pets pt ON pt.customer_id = i.customer_id AND pt.pet_number = 1),
contact AS (
  SELECT customer_id, final_phone, payment_card_issuer, coalesce(pet_name, {_q(R.default_pet_name)}) AS pet_name,
         {DELIVERY_CASE} AS copy_3, {BANK_CASE} AS bank
  FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY final_phone ASC NULLS LAST,
          delivery_flag ASC NULLS LAST, payment_card_issuer ASC NULLS LAST, pet_name ASC NULLS LAST) AS rn
        FROM contact_cand) x
  WHERE rn = 1)"""

CTE_MONTH = f"""month_cohort AS (
  SELECT {NORM_EMAIL('email')} AS email, coalesce(min(cohort), {_q(R.default_customer_cohort)}) AS customer_cohort
  FROM monthly_cohorts WHERE month = {MONTH} AND email IS NOT NULL GROUP BY 1)"""

DISCOUNT_CASE = _case("coupon", R.coupon_discounts, _q(R.default_discount))
CAMPAIGN_KEY_CASE = _case(STRIP("comms_cohort"), R.campaign_keys, _q(R.fallback_campaign_key))
CAMPAIGN_ID_CASE = _case("comms_cohort1", R.campaign_ids)
PATH_CASE = _case(f"upper({STRIP('comms_cohort')})", R.collection_paths)
ROOT = _q(R.site_root)
URL_EXPR = (
    f"CASE WHEN handle0 IS NOT NULL THEN {ROOT} || 'products/' || {STRIP('handle0')} "
    f"WHEN {PATH_CASE} IS NOT NULL THEN {ROOT} || {PATH_CASE} ELSE {ROOT} END"
)
NAME_EXPR = (
    f"CASE WHEN comms_label IN {_in(R.generic_name_labels)} THEN {_q(R.default_product_name)} "
    f"ELSE coalesce(title, {_q(R.default_product_name)}) END"
)
AUDIENCE_SELECT = """customer_id, email, segment, sku, total_inventory, recency_category, behavior_category,
  comms_label, comms_cohort, customer_cohort, handle, product_name, comms_cohort1, campaign_id, coupon,
  final_phone, payment_card_issuer, pet_name, copy_3, coupon_discount, bank, copy_2"""


def _enriched(source: str) -> str:
    return f"""{CTE_PRODUCT},
{CTE_COUPONS},
{CTE_CONTACT},
{CTE_MONTH},
e0 AS (
  SELECT a.*, coalesce(m.customer_cohort, {_q(R.default_customer_cohort)}) AS customer_cohort,
         p.title, p.handle AS handle0, coalesce(cp.coupon, {_q(R.default_coupon)}) AS coupon,
         ct.final_phone, ct.payment_card_issuer, coalesce(ct.pet_name, {_q(R.default_pet_name)}) AS pet_name,
         coalesce(ct.copy_3, {_q(R.default_delivery_copy)}) AS copy_3, ct.bank
  FROM {source} a
  LEFT JOIN month_cohort m ON m.email = a.email
  LEFT JOIN product p ON p.sku = a.sku
  LEFT JOIN coupons cp ON cp.customer_id = a.customer_id
  LEFT JOIN contact ct ON ct.customer_id = a.customer_id),
e1 AS (
  SELECT *, {URL_EXPR} AS handle, {NAME_EXPR} AS product_name, {CAMPAIGN_KEY_CASE} AS comms_cohort1,
         {DISCOUNT_CASE} AS coupon_discount
  FROM e0),
enriched AS (
  SELECT *, CAST({CAMPAIGN_ID_CASE} AS BIGINT) AS campaign_id,
         '*' || coupon || '* & Get *' || coupon_discount || '* + ' ||
         CASE WHEN bank IS NULL THEN '*Extra Bank Discounts on*' ELSE '*Extra 5% OFF* on ' || bank END AS copy_2
  FROM e1)"""


# --- Queries --------------------------------------------------------------------------------------

ELIGIBLE_CUSTOMERS_SQL = f"WITH {CTE_ELIGIBLE} SELECT customer_id, email FROM eligible"

IDENTITY_MAP_SQL = f"WITH {CTE_IDMAP} SELECT customer_id, email FROM idmap"

TOP_RECENCY_CATEGORY_SQL = f"WITH {CTE_SIG}, {_cte_top('recency')} SELECT * FROM top_recency"
TOP_BEHAVIOR_CATEGORY_SQL = f"WITH {CTE_SIG}, {_cte_top('behavior')} SELECT * FROM top_behavior"

CUSTOMER_SIGNALS_SQL = f"WITH {CTE_SIGNALS} SELECT email, recency_category, behavior_category FROM signals"

BEST_SIGNAL_PER_EMAIL_SQL = f"""WITH {CTE_SIGNALS}
SELECT email, 'recency' AS kind, ah_category, score FROM best_recency
UNION ALL SELECT email, 'behavior' AS kind, ah_category, score FROM best_behavior"""

SIGNALS_TO_EMAIL_SQL = f"""WITH {CTE_IDMAP}
SELECT {DOUBLE_ID('s.customer_id')} AS customer_id, m.email, s.ah_category, s.recency_score, s.behavior_score
FROM category_signals s LEFT JOIN idmap m ON m.customer_id = {DOUBLE_ID('s.customer_id')}"""

FILTER_SIGNAL_ROWS_SQL = f"""WITH {CTE_SIG}
SELECT cid AS customer_id, 'recency' AS kind, ah_category, recency_score AS score FROM sig
WHERE ah_category IS NOT NULL AND ah_category NOT IN {EXCLUDED} AND recency_score IS NOT NULL AND NOT isnan(recency_score)
UNION ALL
SELECT cid AS customer_id, 'behavior' AS kind, ah_category, behavior_score AS score FROM sig
WHERE ah_category IS NOT NULL AND ah_category NOT IN {EXCLUDED} AND behavior_score IS NOT NULL AND NOT isnan(behavior_score)"""

STAGE_CATEGORY_SIGNALS_SQL = f"""SELECT {DOUBLE_ID('customer_id')} AS customer_id, ah_category,
  CASE WHEN isnan(recency_score) THEN NULL ELSE recency_score END AS recency_score,
  CASE WHEN isnan(behavior_score) THEN NULL ELSE behavior_score END AS behavior_score
FROM category_signals"""

NORMALIZE_CUSTOMER_IDS_SQL = f"""SELECT raw_customer_id, {DOUBLE_ID('raw_customer_id')} AS customer_id_text,
  {DOUBLE_ID('raw_customer_id')} IN (SELECT CAST(customer_id AS VARCHAR) FROM identities) AS matched
FROM (SELECT DISTINCT customer_id AS raw_customer_id FROM category_signals
      WHERE customer_id IS NOT NULL AND NOT isnan(customer_id)) d"""

UNMATCHED_SIGNAL_IDS_SQL = f"""SELECT {DOUBLE_ID('customer_id')} AS customer_id, count(*) AS rows
FROM category_signals
WHERE {DOUBLE_ID('customer_id')} IS NULL
   OR {DOUBLE_ID('customer_id')} NOT IN (SELECT CAST(customer_id AS VARCHAR) FROM identities)
GROUP BY 1"""

COLLAPSE_SEGMENTS_SQL = f"WITH {CTE_COLLAPSE} SELECT email, segment, sku, total_inventory FROM collapsed"

DISTINCT_SEGMENT_CANDIDATES_SQL = """SELECT email, segment, sku, total_inventory, count(*) AS copies
FROM segment_candidates GROUP BY ALL"""

SEGMENT_DOMAIN_SQL = f"""SELECT segment, {INITCAP_SEG('segment')} AS normalized,
  CAST({_case(INITCAP_SEG('segment'), R.raw_segment_ranks)} AS INTEGER) AS priority, count(*) AS rows
FROM segment_candidates GROUP BY segment"""

CHECK_SEGMENT_DOMAIN_SQL = f"""SELECT {INITCAP_SEG('segment')} AS segment,
  count(*) FILTER (WHERE email IS NOT NULL) AS with_email, count(*) FILTER (WHERE email IS NULL) AS without_email
FROM segment_candidates
WHERE {_case(INITCAP_SEG('segment'), R.raw_segment_ranks)} IS NULL
GROUP BY 1"""

UNMATCHED_SEGMENT_SKUS_SQL = f"""SELECT sku, count(*) AS rows, count(DISTINCT {NORM_EMAIL('email')}) AS emails
FROM segment_candidates
WHERE sku IS NOT NULL AND sku NOT IN (SELECT sku FROM variants)
GROUP BY sku"""

LABELED_BASE_SQL = f"WITH {CTE_LABELED} SELECT * FROM labeled"

MONTHLY_COHORT_BY_EMAIL_SQL = f"WITH {CTE_MONTH} SELECT email, customer_cohort FROM month_cohort"

MESSAGE_WINDOW_SQL = f"SELECT * FROM message_log WHERE sent_at >= {MSG_CUTOFF}"

CONTACTED_CUSTOMERS_SQL = f"WITH {CTE_CONTACTED} SELECT customer_id, last_sent_at, messages FROM contacted"

FAILED_CONTACT_CUSTOMERS_SQL = f"""SELECT CAST(customer_id AS VARCHAR) AS customer_id, count(*) AS failures
FROM message_log
WHERE failed_at >= {MSG_CUTOFF} AND customer_id IS NOT NULL
  AND template_name IN ('promo_weekend_sale', 'journey_cart')
GROUP BY 1"""

SUPPRESS_CONTACTED_SQL = f"WITH {CTE_SUPPRESSED} SELECT * FROM suppressed"

LAST_PURCHASE_SQL = """SELECT CAST(customer_id AS VARCHAR) AS customer_id, max(created_at) AS last_purchase_at,
  count(*) AS valid_lines
FROM order_lines WHERE line_item_status = 'Valid' AND customer_id IS NOT NULL GROUP BY 1"""

RECENT_PURCHASERS_SQL = f"WITH {CTE_BUYERS} SELECT customer_id FROM buyers"

CAPPED_AUDIENCE_SQL = f"WITH {CTE_CAPPED} SELECT * FROM capped"

AUDIENCE_EXPORT_SQL = f"WITH {CTE_CAPPED},\n{_enriched('capped')} SELECT {AUDIENCE_SELECT} FROM enriched"

_DELIVERED_SUPPRESSED = f"""{CTE_LABELED},
contacted AS (
  SELECT DISTINCT CAST(customer_id AS VARCHAR) AS customer_id FROM message_log
  WHERE delivered_at >= {MSG_CUTOFF} AND customer_id IS NOT NULL
    AND (template_name IS NULL OR template_name NOT IN {EXEMPT})),
suppressed AS (
  SELECT * FROM labeled l WHERE NOT EXISTS (SELECT 1 FROM contacted c WHERE c.customer_id = l.customer_id))"""

_FAILED_SUPPRESSED = f"""{CTE_LABELED},
contacted AS (
  SELECT DISTINCT CAST(customer_id AS VARCHAR) AS customer_id FROM message_log
  WHERE failed_at >= {MSG_CUTOFF} AND customer_id IS NOT NULL
    AND template_name IN ('promo_weekend_sale', 'journey_cart')),
suppressed AS (
  SELECT * FROM labeled l WHERE NOT EXISTS (SELECT 1 FROM contacted c WHERE c.customer_id = l.customer_id))"""

AUDIENCE_DELIVERED_SQL = (
    f"WITH {_cte_capped(_DELIVERED_SUPPRESSED)},\n{_enriched('capped')} SELECT {AUDIENCE_SELECT} FROM enriched"
)
AUDIENCE_FAILED_SQL = (
    f"WITH {_cte_capped(_FAILED_SUPPRESSED)},\n{_enriched('capped')} SELECT {AUDIENCE_SELECT} FROM enriched"
)

AUDIENCE_PREVIEW_SQL = f"""WITH {CTE_CAPPED},\n{_enriched('capped')}
SELECT CAST(row_number() OVER (ORDER BY priority_rank, email) AS INTEGER) AS position, email, customer_id, pet_name,
  final_phone, comms_label, comms_cohort, product_name, (SELECT count(*) FROM enriched) AS total_rows
FROM enriched ORDER BY priority_rank, email LIMIT 50"""

ENRICHED_CANDIDATES_SQL = f"WITH {CTE_LABELED},\n{_enriched('labeled')} SELECT {AUDIENCE_SELECT} FROM enriched"

CAMPAIGN_VOLUME_SQL = f"""WITH {CTE_CAPPED},\n{_enriched('capped')}
SELECT campaign_id, comms_cohort1, comms_label, coupon, count(*) AS rows FROM enriched GROUP BY ALL"""

AUDIENCE_MISSING_CONTACT_SQL = f"""WITH {CTE_CAPPED},\n{_enriched('capped')}
SELECT comms_label, count(*) AS rows, count(*) FILTER (WHERE final_phone IS NULL) AS no_phone,
  count(*) FILTER (WHERE pet_name = {_q(R.default_pet_name)}) AS default_pet,
  count(*) FILTER (WHERE NOT starts_with(handle, {_q(R.site_root + 'products/')})) AS generic_link
FROM enriched GROUP BY comms_label"""

CHECK_ROW_CAP_SQL = f"""WITH {CTE_CAPPED}
SELECT count(*) AS rows, CAST({TARGET} AS BIGINT) AS daily_target, count(*) > {TARGET} AS over FROM capped"""

LABEL_TIER_COUNTS_SQL = f"""WITH {CTE_CAPPED},
labels(comms_label, priority_rank) AS (VALUES {", ".join(f"({_q(k)}, {v})" for k, v in R.label_ranks.items())})
SELECT d.comms_label, CAST(d.priority_rank AS INTEGER) AS priority_rank,
  (SELECT count(*) FROM labeled x WHERE x.comms_label = d.comms_label) AS labelled,
  (SELECT count(*) FROM pool x WHERE x.comms_label = d.comms_label) AS pool,
  (SELECT count(*) FROM capped x WHERE x.comms_label = d.comms_label) AS kept
FROM labels d"""

AUDIENCE_FUNNEL_SQL = f"""WITH {CTE_CAPPED}
SELECT 'signals' AS stage, count(*) AS rows FROM signals
UNION ALL SELECT 'eligible', count(*) FROM eligible
UNION ALL SELECT 'labelled', count(*) FROM labeled
UNION ALL SELECT 'cohort', count(*) FROM labeled
UNION ALL SELECT 'suppressed', count(*) FROM suppressed
UNION ALL SELECT 'purchasers', count(*) FROM pool
UNION ALL SELECT 'capped', count(*) FROM capped
UNION ALL SELECT 'pool:' || comms_label, count(*) FROM pool GROUP BY comms_label"""

PRODUCT_BY_SKU_SQL = f"WITH {CTE_PRODUCT} SELECT sku, product_id, title, handle FROM product"

COUPON_BY_CUSTOMER_SQL = f"WITH {CTE_COUPONS} SELECT customer_id, tags, coupon, {DISCOUNT_CASE} AS coupon_discount FROM coupons"

CONTACT_BUNDLE_SQL = f"WITH {CTE_CONTACT} SELECT customer_id, final_phone, payment_card_issuer, pet_name, copy_3, bank FROM contact"

OFFER_COPY_SQL = f"""WITH {CTE_COUPONS},
{CTE_CONTACT},
o AS (
  SELECT i.customer_id, coalesce(cp.coupon, {_q(R.default_coupon)}) AS coupon, ct.bank
  FROM (SELECT DISTINCT CAST(customer_id AS VARCHAR) AS customer_id FROM identities) i
  LEFT JOIN coupons cp ON cp.customer_id = i.customer_id
  LEFT JOIN contact ct ON ct.customer_id = i.customer_id),
o2 AS (SELECT *, {DISCOUNT_CASE} AS coupon_discount FROM o)
SELECT customer_id, coupon, coupon_discount, bank,
  '*' || coupon || '* & Get *' || coupon_discount || '* + ' ||
  CASE WHEN bank IS NULL THEN '*Extra Bank Discounts on*' ELSE '*Extra 5% OFF* on ' || bank END AS copy_2
FROM o2"""

CAMPAIGN_ASSIGNMENT_SQL = f"""WITH {CTE_LABELED},
c AS (SELECT comms_cohort, count(*) AS rows FROM labeled GROUP BY comms_cohort),
c1 AS (SELECT *, {CAMPAIGN_KEY_CASE} AS comms_cohort1 FROM c)
SELECT comms_cohort, comms_cohort1, CAST({CAMPAIGN_ID_CASE} AS BIGINT) AS campaign_id, rows FROM c1"""

PRODUCT_LINKS_SQL = f"""WITH {CTE_LABELED},
{CTE_PRODUCT},
x AS (SELECT l.*, p.title, p.handle AS handle0 FROM labeled l LEFT JOIN product p ON p.sku = l.sku)
SELECT email, {URL_EXPR} AS handle, {NAME_EXPR} AS product_name FROM x"""

NORMALIZE_EMAILS_SQL = f"""SELECT email AS raw_email, {NORM_EMAIL('email')} AS normalized, count(*) AS sources
FROM (SELECT email FROM identities UNION ALL SELECT email FROM segment_candidates
      UNION ALL SELECT email FROM monthly_cohorts) u
WHERE email IS NOT NULL GROUP BY email"""

SHARED_EMAIL_GROUPS_SQL = f"""WITH ids AS (
  SELECT DISTINCT customer_id, {NORM_EMAIL('email')} AS email,
    customer_id IN (SELECT customer_id FROM profiles WHERE customer_doa IS NOT NULL) AS eligible
  FROM identities WHERE email IS NOT NULL)
SELECT email, count(*) AS ids, count(*) FILTER (WHERE eligible) AS eligible_ids,
  min(CASE WHEN eligible THEN CAST(customer_id AS VARCHAR) END) AS kept_id
FROM ids GROUP BY email HAVING count(*) >= 2"""

AUDIENCE_ORDER_LINES_SQL = f"""WITH {CTE_SUPPRESSED}
SELECT * FROM order_lines o WHERE CAST(o.customer_id AS VARCHAR) IN (SELECT customer_id FROM suppressed)"""

BEST_LABEL_PER_EMAIL_SQL = f"""WITH {CTE_SIGNALS},
{CTE_COLLAPSE},
rows0 AS (
  SELECT CAST(i.customer_id AS VARCHAR) AS customer_id, {NORM_EMAIL('i.email')} AS email FROM identities i
  WHERE i.email IS NOT NULL),
j AS (
  SELECT r.customer_id, r.email, coalesce(c.segment, 'Generic') AS segment, s.recency_category, s.behavior_category
  FROM rows0 r LEFT JOIN collapsed c ON c.email = r.email LEFT JOIN signals s ON s.email = r.email),
l AS (SELECT *, {LABEL_CASE} AS comms_label FROM j),
r AS (SELECT *, CAST({LABEL_RANK} AS INTEGER) AS priority_rank FROM l)
SELECT email, customer_id, comms_label, priority_rank FROM (
  SELECT *, row_number() OVER (PARTITION BY email ORDER BY priority_rank, customer_id) AS rn FROM r) x
WHERE rn = 1"""

FAILED_TEMPLATES_SQL = f"""SELECT CAST(row_number() OVER (ORDER BY template_name) AS INTEGER) AS position, template_name
FROM (SELECT DISTINCT template_name FROM message_log
      WHERE failed_at >= {MSG_CUTOFF} AND template_name IS NOT NULL AND trim(template_name) <> '') t"""

TEMPLATE_DELIVERY_DAILY_SQL = """WITH m AS (SELECT DISTINCT * FROM message_log)
SELECT CAST(sent_at AS DATE) AS day, template_name, count(*) AS sent,
  count(*) FILTER (WHERE delivered_at IS NOT NULL) AS delivered,
  count(*) FILTER (WHERE failed_at IS NOT NULL) AS failed,
  count(*) FILTER (WHERE delivered_at IS NULL AND failed_at IS NULL) AS pending
FROM m GROUP BY ALL"""

CONTACT_FREQUENCY_SQL = f"""WITH m AS (
  SELECT DISTINCT * FROM message_log
  WHERE customer_id IS NOT NULL AND (template_name IS NULL OR template_name NOT IN {EXEMPT}))
SELECT CAST(customer_id AS VARCHAR) AS customer_id,
  count(*) FILTER (WHERE sent_at >= TIMESTAMP '2025-06-23') AS last_7d,
  count(*) FILTER (WHERE sent_at >= TIMESTAMP '2025-05-31') AS last_30d,
  count(*) FILTER (WHERE sent_at >= TIMESTAMP '2025-04-01') AS last_90d
FROM m GROUP BY 1 HAVING count(*) FILTER (WHERE sent_at >= TIMESTAMP '2025-04-01') > 0"""

SUPPRESSION_IMPACT_BY_TEMPLATE_SQL = f"""WITH {CTE_ELIGIBLE},
p AS (
  SELECT DISTINCT CAST(customer_id AS VARCHAR) AS customer_id, template_name FROM message_log
  WHERE customer_id IS NOT NULL AND sent_at >= {MSG_CUTOFF}
    AND (template_name IS NULL OR template_name NOT IN {EXEMPT})
    AND CAST(customer_id AS VARCHAR) IN (SELECT customer_id FROM eligible)),
n AS (SELECT customer_id, count(*) AS k FROM p GROUP BY 1)
SELECT p.template_name, count(*) AS customers, count(*) FILTER (WHERE n.k = 1) AS only_reason
FROM p JOIN n USING (customer_id) GROUP BY p.template_name"""

PURCHASE_RECENCY_DISTRIBUTION_SQL = f"""WITH {CTE_ELIGIBLE},
lp AS (SELECT CAST(customer_id AS VARCHAR) AS customer_id, max(created_at) AS t FROM order_lines
       WHERE line_item_status = 'Valid' AND customer_id IS NOT NULL GROUP BY 1),
d AS (SELECT e.customer_id, lp.t, date_diff('day', CAST(lp.t AS DATE), DATE '2025-06-30') AS days
      FROM eligible e LEFT JOIN lp ON lp.customer_id = e.customer_id)
SELECT CASE WHEN t IS NULL THEN 'never' WHEN days < 0 THEN 'future' WHEN days <= 30 THEN '0-30'
  WHEN days <= 90 THEN '31-90' WHEN days <= 180 THEN '91-180' WHEN days <= 365 THEN '181-365'
  WHEN days <= 730 THEN '366-730' ELSE '731+' END AS bucket, count(*) AS customers
FROM d GROUP BY 1"""

COUPON_MIX_SQL = f"""WITH {CTE_ELIGIBLE},
{CTE_COUPONS},
{CTE_CONTACT}
SELECT coalesce(cp.coupon, {_q(R.default_coupon)}) AS coupon, ct.bank, count(*) AS customers
FROM eligible e LEFT JOIN coupons cp ON cp.customer_id = e.customer_id
LEFT JOIN contact ct ON ct.customer_id = e.customer_id GROUP BY ALL"""

SIGNAL_COVERAGE_SQL = f"""WITH {CTE_LABELED}
SELECT comms_label, count(*) AS emails,
  count(*) FILTER (WHERE segment <> 'Generic') AS with_segment,
  count(*) FILTER (WHERE recency_category IS NOT NULL) AS with_recency,
  count(*) FILTER (WHERE behavior_category IS NOT NULL) AS with_behavior,
  CAST(count(*) FILTER (WHERE segment <> 'Generic' OR recency_category IS NOT NULL
       OR behavior_category IS NOT NULL) AS DOUBLE) / count(*) AS share_any
FROM labeled GROUP BY comms_label"""

COHORT_TRANSITIONS_SQL = f"""WITH m AS (
  SELECT {NORM_EMAIL('email')} AS email, month, coalesce(min(cohort), {_q(R.default_customer_cohort)}) AS cohort
  FROM monthly_cohorts WHERE email IS NOT NULL AND regexp_full_match(month, '[0-9]{{6}}') GROUP BY 1, 2)
SELECT a.month AS from_month, a.cohort AS from_cohort, b.cohort AS to_cohort, count(*) AS emails
FROM m a JOIN m b ON a.email = b.email
  AND b.month = strftime(strptime(a.month, '%Y%m') + INTERVAL 1 MONTH, '%Y%m')
GROUP BY ALL"""

CHECK_UNIQUE_EMAIL_SQL = f"""WITH {CTE_LABELED}
SELECT 'eligible_customers' AS relation, email, count(*) AS count FROM eligible WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1
UNION ALL SELECT 'collapse_segments', email, count(*) FROM collapsed WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1
UNION ALL SELECT 'customer_signals', email, count(*) FROM signals WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1
UNION ALL SELECT 'labeled_base', email, count(*) FROM labeled WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1"""

CHECK_JOIN_CARDINALITY_SQL = f"""WITH {CTE_LABELED}
SELECT 'eligible_customers' AS side, email AS key_value, count(*) AS count FROM eligible WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1
UNION ALL SELECT 'collapse_segments', email, count(*) FROM collapsed WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1
UNION ALL SELECT 'customer_signals', email, count(*) FROM signals WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1
UNION ALL SELECT 'top_recency_category', customer_id, count(*) FROM top_recency GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'top_behavior_category', customer_id, count(*) FROM top_behavior GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'identity_map', customer_id, count(*) FROM idmap GROUP BY 2 HAVING count(*) > 1"""

CHECK_SIGNAL_EMAIL_NOT_NULL_SQL = f"""WITH {CTE_SIGNALS}
SELECT 'recency' AS kind, count(*) AS winners, count(*) FILTER (WHERE m.email IS NULL) AS without_email
FROM top_recency t LEFT JOIN idmap m ON m.customer_id = t.customer_id
UNION ALL
SELECT 'behavior', count(*), count(*) FILTER (WHERE m.email IS NULL)
FROM top_behavior t LEFT JOIN idmap m ON m.customer_id = t.customer_id"""

AUDIENCE_QUALITY_REPORT_SQL = f"""WITH seg AS (SELECT {INITCAP_SEG('segment')} AS s FROM segment_candidates)
SELECT 'unique_eligible_email' AS "check", {NORM_EMAIL('email')} AS value, count(DISTINCT customer_id) AS count
FROM identities
WHERE email IS NOT NULL AND customer_id IN (SELECT customer_id FROM profiles WHERE customer_doa IS NOT NULL)
GROUP BY 2 HAVING count(DISTINCT customer_id) >= 2
UNION ALL
SELECT 'unknown_segment', coalesce(s, 'NULL'), count(*) FROM seg
WHERE {_case('s', R.raw_segment_ranks)} IS NULL GROUP BY 2
UNION ALL
SELECT 'signal_without_email', {DOUBLE_ID('customer_id')}, count(*) FROM category_signals
WHERE {DOUBLE_ID('customer_id')} IS NOT NULL
  AND {DOUBLE_ID('customer_id')} NOT IN (SELECT CAST(customer_id AS VARCHAR) FROM identities WHERE email IS NOT NULL)
GROUP BY 2"""

CUSTOMER_PROFILE_WIDE_SQL = f"""WITH {CTE_LABELED},
{CTE_COUPONS},
{CTE_CONTACT},
lc AS (SELECT CAST(customer_id AS VARCHAR) AS customer_id, max(sent_at) AS last_sent_at FROM message_log
       WHERE customer_id IS NOT NULL AND (template_name IS NULL OR template_name NOT IN {EXEMPT}) GROUP BY 1),
lp AS (SELECT CAST(customer_id AS VARCHAR) AS customer_id, max(created_at) AS last_purchase_at FROM order_lines
       WHERE line_item_status = 'Valid' AND customer_id IS NOT NULL GROUP BY 1)
SELECT m.customer_id, m.email, e.customer_id IS NOT NULL AS eligible, l.comms_label, lc.last_sent_at,
  lp.last_purchase_at, coalesce(cp.coupon, {_q(R.default_coupon)}) AS coupon, ct.bank, ct.final_phone
FROM idmap m
LEFT JOIN eligible e ON e.customer_id = m.customer_id AND e.email = m.email
LEFT JOIN labeled l ON l.customer_id = m.customer_id AND l.email = m.email
LEFT JOIN lc ON lc.customer_id = m.customer_id
LEFT JOIN lp ON lp.customer_id = m.customer_id
LEFT JOIN coupons cp ON cp.customer_id = m.customer_id
LEFT JOIN contact ct ON ct.customer_id = m.customer_id"""


_INGEST_COUNTS = """SELECT 'identities' AS "table", 'null_key' AS rule, count(*) AS bad_rows FROM identities WHERE customer_id IS NULL
UNION ALL SELECT 'identities' AS "table", 'blank_email' AS rule, count(*) AS bad_rows FROM identities WHERE {NORM} = ''
UNION ALL SELECT 'identities', 'repeated_row', CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM identities)) AS BIGINT) FROM identities
UNION ALL SELECT 'profiles' AS "table", 'null_key' AS rule, count(*) AS bad_rows FROM profiles WHERE customer_id IS NULL
UNION ALL SELECT 'profiles', 'repeated_row', CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM profiles)) AS BIGINT) FROM profiles
UNION ALL SELECT 'pets' AS "table", 'null_key' AS rule, count(*) AS bad_rows FROM pets WHERE customer_id IS NULL
UNION ALL SELECT 'pets', 'repeated_row', CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM pets)) AS BIGINT) FROM pets
UNION ALL SELECT 'customer_tags' AS "table", 'null_key' AS rule, count(*) AS bad_rows FROM customer_tags WHERE customer_id IS NULL
UNION ALL SELECT 'customer_tags', 'repeated_row', CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM customer_tags)) AS BIGINT) FROM customer_tags
UNION ALL SELECT 'segment_candidates' AS "table", 'null_key' AS rule, count(*) AS bad_rows FROM segment_candidates WHERE email IS NULL
UNION ALL SELECT 'segment_candidates' AS "table", 'blank_email' AS rule, count(*) AS bad_rows FROM segment_candidates WHERE {NORM} = ''
UNION ALL SELECT 'segment_candidates', 'repeated_row', CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM segment_candidates)) AS BIGINT) FROM segment_candidates
UNION ALL SELECT 'category_signals' AS "table", 'null_key' AS rule, count(*) AS bad_rows FROM category_signals WHERE customer_id IS NULL OR isnan(customer_id)
UNION ALL SELECT 'category_signals', 'repeated_row', CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM category_signals)) AS BIGINT) FROM category_signals
UNION ALL SELECT 'monthly_cohorts' AS "table", 'null_key' AS rule, count(*) AS bad_rows FROM monthly_cohorts WHERE email IS NULL
UNION ALL SELECT 'monthly_cohorts' AS "table", 'blank_email' AS rule, count(*) AS bad_rows FROM monthly_cohorts WHERE {NORM} = ''
UNION ALL SELECT 'monthly_cohorts' AS "table", 'bad_month' AS rule, count(*) AS bad_rows FROM monthly_cohorts WHERE month IS NULL OR NOT regexp_full_match(month, '[0-9]{6}')
UNION ALL SELECT 'monthly_cohorts', 'repeated_row', CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM monthly_cohorts)) AS BIGINT) FROM monthly_cohorts
UNION ALL SELECT 'message_log' AS "table", 'null_key' AS rule, count(*) AS bad_rows FROM message_log WHERE customer_id IS NULL
UNION ALL SELECT 'message_log' AS "table", 'future_time' AS rule, count(*) AS bad_rows FROM message_log WHERE sent_at > TIMESTAMP '2025-06-30 23:59:59.999999'
UNION ALL SELECT 'message_log' AS "table", 'delivered_before_sent' AS rule, count(*) AS bad_rows FROM message_log WHERE delivered_at < sent_at
UNION ALL SELECT 'message_log', 'repeated_row', CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM message_log)) AS BIGINT) FROM message_log
UNION ALL SELECT 'order_lines' AS "table", 'null_key' AS rule, count(*) AS bad_rows FROM order_lines WHERE customer_id IS NULL
UNION ALL SELECT 'order_lines' AS "table", 'unknown_status' AS rule, count(*) AS bad_rows FROM order_lines WHERE line_item_status IS NULL OR line_item_status NOT IN ('Valid', 'Returned', 'Cancelled', 'Refunded')
UNION ALL SELECT 'order_lines' AS "table", 'future_time' AS rule, count(*) AS bad_rows FROM order_lines WHERE created_at > TIMESTAMP '2025-06-30 23:59:59.999999'
UNION ALL SELECT 'order_lines', 'repeated_row', CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_lines)) AS BIGINT) FROM order_lines
UNION ALL SELECT 'products', 'repeated_row', CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM products)) AS BIGINT) FROM products
UNION ALL SELECT 'variants', 'repeated_row', CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM variants)) AS BIGINT) FROM variants"""

SOURCE_INGEST_VALIDATION_SQL = "SELECT * FROM (" + _INGEST_COUNTS.replace("{NORM}", NORM_EMAIL("email")) + ") c WHERE bad_rows > 0"

AUDIENCE_HISTORY_APPEND_SQL = f"""WITH {CTE_CAPPED},\n{_enriched('capped')}
SELECT DATE '2025-06-30' AS as_of, customer_id, email, comms_label, comms_cohort, comms_cohort1, campaign_id, sku, coupon
FROM enriched"""


def _sweep_sql() -> str:
    parts = []
    for ev in ("sent", "delivered", "failed"):
        for d in (1, 3, 7, 14, 30):
            exempt = "" if ev == "failed" else f" AND (m.template_name IS NULL OR m.template_name NOT IN {EXEMPT})"
            parts.append(
                f"""SELECT '{ev}' AS event_type, CAST({d} AS INTEGER) AS days, count(*) AS pool FROM labeled l
  WHERE l.customer_id IN (SELECT customer_id FROM buyers)
    AND NOT EXISTS (SELECT 1 FROM message_log m WHERE CAST(m.customer_id AS VARCHAR) = l.customer_id
                    AND m.{ev}_at >= TIMESTAMP '2025-06-30' - INTERVAL {d} DAY{exempt})"""
            )
    return f"WITH {CTE_LABELED},\n{CTE_BUYERS}\n" + "\nUNION ALL ".join(parts)


SUPPRESSION_WINDOW_SWEEP_SQL = _sweep_sql()

AUDIENCE_BACKFILL_SQL = f"""WITH {CTE_LABELED},
days AS (SELECT CAST(d AS DATE) AS as_of FROM range(DATE '2025-06-01', DATE '2025-07-01', INTERVAL 1 DAY) t(d)),
pool AS (
  SELECT d.as_of, l.comms_label, l.priority_rank, l.email FROM days d, labeled l
  WHERE NOT EXISTS (SELECT 1 FROM message_log m WHERE CAST(m.customer_id AS VARCHAR) = l.customer_id
                    AND m.sent_at >= d.as_of - INTERVAL 7 DAY
                    AND (m.template_name IS NULL OR m.template_name NOT IN {EXEMPT}))
    AND EXISTS (SELECT 1 FROM order_lines o WHERE CAST(o.customer_id AS VARCHAR) = l.customer_id
                AND o.line_item_status = 'Valid' AND o.created_at >= d.as_of - INTERVAL 365 DAY)),
ranked AS (SELECT *, row_number() OVER (PARTITION BY as_of ORDER BY priority_rank, email) AS rn FROM pool)
SELECT as_of, comms_label, count(*) AS kept FROM ranked WHERE rn <= {TARGET} GROUP BY ALL"""

AUDIENCE_STOCKOUT_PROMOTIONS_SQL = f"""WITH {CTE_CAPPED}
SELECT comms_label, count(*) AS with_sku, count(*) FILTER (WHERE total_inventory <= 0) AS out_of_stock,
  count(*) FILTER (WHERE total_inventory IS NULL) AS unknown_stock
FROM capped WHERE sku IS NOT NULL GROUP BY comms_label"""

_LOG_ONCE = f"""log_once AS (
  SELECT DISTINCT ON (message_id) * FROM message_log
  WHERE customer_id IS NOT NULL AND (template_name IS NULL OR template_name NOT IN {EXEMPT}))"""
_LINES_ONCE = "lines_once AS (SELECT DISTINCT ON (line_id) * FROM order_lines WHERE line_item_status = 'Valid')"

MESSAGE_PURCHASE_ATTRIBUTION_SQL = f"""WITH {_LOG_ONCE}, {_LINES_ONCE},
credited AS (
  SELECT l.line_id, arg_max(m.message_id, (m.delivered_at, m.message_id)) AS message_id
  FROM lines_once l JOIN log_once m ON m.customer_id = l.customer_id
    AND m.delivered_at <= l.created_at AND m.delivered_at >= l.created_at - INTERVAL 168 HOURS
  GROUP BY l.line_id)
SELECT m.template_name, count(DISTINCT m.message_id) AS messages, count(DISTINCT l.customer_id) AS buyers,
  count(DISTINCT l.order_id) AS orders, CAST(coalesce(sum(l.quantity), 0) AS BIGINT) AS units
FROM log_once m LEFT JOIN credited c ON c.message_id = m.message_id LEFT JOIN lines_once l ON l.line_id = c.line_id
WHERE m.delivered_at IS NOT NULL GROUP BY m.template_name"""

SUPPRESSION_BREACH_AUDIT_SQL = f"""WITH {_LOG_ONCE},
judged AS (
  SELECT template_name, customer_id, coalesce(max(sent_at) OVER (
    PARTITION BY customer_id ORDER BY sent_at RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
    >= date_trunc('day', sent_at) - INTERVAL 7 DAYS, false) AS breach
  FROM log_once)
SELECT template_name, count(*) AS messages, count(*) FILTER (breach) AS breaches,
  count(DISTINCT customer_id) FILTER (breach) AS customers
FROM judged GROUP BY template_name"""

AFFINITY_CANDIDATES_SQL = f"""WITH {CTE_IDMAP}, {_LINES_ONCE},
held AS (SELECT DISTINCT order_id, sku FROM lines_once WHERE sku IS NOT NULL),
orders AS (SELECT sku, count(*) AS n FROM held GROUP BY sku),
shared AS (SELECT a.sku, b.sku AS partner, count(*) AS both_n FROM held a JOIN held b ON a.order_id = b.order_id AND a.sku <> b.sku GROUP BY ALL),
best AS (
  SELECT s.sku, s.partner, s.both_n / (a.n + b.n - s.both_n) AS affinity
  FROM shared s JOIN orders a ON a.sku = s.sku JOIN orders b ON b.sku = s.partner
  QUALIFY row_number() OVER (PARTITION BY s.sku ORDER BY affinity DESC, s.partner) = 1),
latest AS (
  SELECT i.email, l.sku FROM lines_once l JOIN idmap i ON i.customer_id = CAST(l.customer_id AS VARCHAR)
  WHERE i.email IS NOT NULL AND l.sku IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY i.email ORDER BY l.created_at DESC, l.line_id DESC) = 1)
SELECT l.email, 'Affinity Product' AS segment, b.partner AS sku, b.affinity FROM latest l JOIN best b ON b.sku = l.sku"""

AUDIENCE_CAP_LARGE_BUDGET_SQL = f"""WITH {CTE_SUPPRESSED}, {CTE_BUYERS},
pool AS (SELECT * FROM suppressed s WHERE customer_id IN (SELECT customer_id FROM buyers))
SELECT *, row_number() OVER (ORDER BY priority_rank, email) <= ceil(count(*) OVER () / 2) AS selected FROM pool"""

AUDIENCE_DECISION_LOG_SQL = f"""WITH {CTE_CAPPED},
accounts AS (SELECT DISTINCT CAST(customer_id AS VARCHAR) AS customer_id, {NORM_EMAIL('email')} AS email FROM identities),
reasons AS (
  SELECT a.*, l.comms_label AS label, CASE WHEN a.email IS NULL THEN 'no_email'
    WHEN a.customer_id NOT IN (SELECT CAST(customer_id AS VARCHAR) FROM profiles WHERE customer_doa IS NOT NULL) THEN 'not_eligible'
    WHEN l.customer_id <> a.customer_id THEN 'other_account'
    WHEN a.customer_id IN (SELECT customer_id FROM contacted) THEN 'contacted'
    WHEN a.customer_id NOT IN (SELECT customer_id FROM buyers) THEN 'no_recent_purchase'
    WHEN a.email NOT IN (SELECT email FROM capped) THEN 'over_budget' ELSE 'selected' END AS outcome
  FROM accounts a LEFT JOIN labeled l ON l.email = a.email)
SELECT customer_id, email, outcome, CASE WHEN outcome NOT IN ('no_email', 'not_eligible', 'other_account') THEN label END AS comms_label FROM reasons"""

REFILL_CALENDAR_SQL = f"""WITH {CTE_IDMAP}, {_LINES_ONCE},
bought AS (
  SELECT i.email, l.sku, l.order_id, min(l.created_at) AS bought_at, CAST(sum(l.quantity) AS BIGINT) AS units
  FROM lines_once l JOIN idmap i ON i.customer_id = CAST(l.customer_id AS VARCHAR)
  WHERE i.email IS NOT NULL AND l.sku IS NOT NULL GROUP BY ALL HAVING sum(l.quantity) >= 1),
paced AS (
  SELECT *, date_diff('microsecond', bought_at, lead(bought_at) OVER w) // (1000000 * units) AS pace, lead(order_id) OVER w IS NULL AS is_last
  FROM bought WINDOW w AS (PARTITION BY email, sku ORDER BY bought_at, order_id)),
own AS (SELECT email, sku, quantile_disc(pace, 0.5) AS pace FROM paced WHERE pace IS NOT NULL GROUP BY ALL),
usual AS (SELECT sku, quantile_disc(pace, 0.5) AS pace FROM paced WHERE pace IS NOT NULL GROUP BY sku)
SELECT p.email, p.sku, p.bought_at, p.units, p.bought_at + to_seconds(p.units * coalesce(o.pace, u.pace)) AS runs_out_at
FROM paced p JOIN usual u ON u.sku = p.sku LEFT JOIN own o ON o.email = p.email AND o.sku = p.sku WHERE p.is_last"""


def _cte_planned(number: int) -> str:
    """The plan of day ``number``, given those of the days before."""
    day = f"(DATE '2025-06-30' + {number})"
    rested = "".join(f" AND email NOT IN (SELECT email FROM day_{n})" for n in range(max(0, number - 7), number))
    return f"""day_{number} AS MATERIALIZED (
  SELECT CAST({day} AS DATE) AS day, l.* FROM labeled_once l LEFT JOIN last_times t USING (customer_id)
  WHERE (t.sent_at IS NULL OR t.sent_at < {day} - INTERVAL 7 DAYS) AND t.bought_at >= {day} - INTERVAL 365 DAYS{rested}
  ORDER BY priority_rank, email LIMIT (SELECT CAST(ceil(count(*) / 50) AS BIGINT) FROM labeled_once))"""


CAMPAIGN_CALENDAR_SQL = f"""WITH {CTE_LABELED}, labeled_once AS MATERIALIZED (SELECT * FROM labeled),
last_times AS MATERIALIZED (
  SELECT CAST(customer_id AS VARCHAR) AS customer_id, max(sent_at) AS sent_at, max(bought_at) AS bought_at FROM (
    SELECT customer_id, sent_at, NULL AS bought_at FROM message_log WHERE template_name IS NULL OR template_name NOT IN {EXEMPT}
    UNION ALL SELECT customer_id, NULL, created_at FROM order_lines WHERE line_item_status = 'Valid')
  WHERE customer_id IS NOT NULL GROUP BY ALL),
{", ".join(map(_cte_planned, range(14)))}
{" UNION ALL ".join(f"SELECT day, customer_id, email, comms_label, comms_cohort, priority_rank FROM day_{n}" for n in range(14))}"""
