"""Reference SQL for DuckDB, stating what each job returns for run date 2026-07-02.

Each constant is the body of one stage, written from the stage's definition
rather than from the Spark code, over the input tables registered as views
under their names.  :func:`reference_sql` chains the stages a job needs into
one ``WITH`` query.  The tests compare every job with its query.
"""

from __future__ import annotations

CODE_OK = (
    "{c} IS NOT NULL AND {s} IS NOT NULL AND length(CAST({c} AS VARCHAR)) <= 2 "
    "AND length(CAST({s} AS VARCHAR)) <= 2"
)
CODE = "lpad(CAST({c} AS VARCHAR), 2, '0') || lpad(CAST({s} AS VARCHAR), 2, '0')"
UNITS = "CAST(round(exp(-date_diff('day', sale_date, DATE '2026-07-01') / 180.0) * 1e12) AS BIGINT)"

CLEAN_STORE_SALES = """
SELECT * FROM store_sales
WHERE qty > 0 AND amount > 0 AND subcategory IS NOT NULL AND subcategory NOT IN (91, 97)
"""

CLEAN_ONLINE_SALES = "SELECT * FROM online_sales WHERE unit_price > 0 AND qty > 0"

ITEM_TAXONOMY = "SELECT DISTINCT item, category, subcategory FROM item_master WHERE ds = DATE '2026-06-30'"

ITEM_CATALOG = """
SELECT DISTINCT item, category, subcategory, shelf_number, description, product_description, product_id
FROM item_master WHERE ds = DATE '2026-06-30'
"""

UNIFY_SALES = """
SELECT visit, club, item, household, member, card, category, subcategory, amount, qty, unit_price,
       unit_cost, sale_date, 'store' AS channel
FROM clean_store_sales
UNION ALL
SELECT CAST(NULL AS BIGINT), 0, item, CAST(0 AS BIGINT), member, card, category, subcategory,
       unit_price * qty, qty, unit_price, 0.0, sale_date, 'online'
FROM clean_online_sales
"""

CREDIT_ONLINE_TO_CLUBS = """
SELECT visit, club, item, household, member, card, category, subcategory, amount, qty, unit_price,
       unit_cost, sale_date, 'store' AS channel
FROM clean_store_sales
UNION ALL
SELECT CAST(NULL AS BIGINT), f.club, o.item, CAST(0 AS BIGINT), o.member, o.card, o.category, o.subcategory,
       o.unit_price * o.qty, o.qty, o.unit_price, 0.0, o.sale_date, 'online'
FROM clean_online_sales o CROSS JOIN (VALUES (9001), (9002)) AS f(club)
"""

RECLASSIFY_SALES = """
SELECT l.channel, l.member, l.card, l.item, t.category, t.subcategory, l.sale_date, l.qty, l.spend
FROM (
  SELECT 'store' AS channel, member, card, item, sale_date, qty, amount AS spend FROM clean_store_sales
  UNION ALL
  SELECT 'online', member, card, item, sale_date, qty, unit_price * qty FROM clean_online_sales
) l JOIN item_taxonomy t ON l.item = t.item
"""

TRAINING_SALES_SUBCAT = f"""
SELECT channel, member, card, item, {CODE.format(c='category', s='subcategory')} AS subcat, sale_date
FROM reclassify_sales
WHERE sale_date BETWEEN DATE '2025-07-02' AND DATE '2026-07-01'
  AND member IS NOT NULL AND card IS NOT NULL AND {CODE_OK.format(c='category', s='subcategory')}
"""

TRAINING_SALES_ITEM = """
SELECT channel, member, card, item, sale_date FROM (
  SELECT 'store' AS channel, member, card, item, sale_date FROM clean_store_sales
  UNION ALL
  SELECT 'online', member, card, item, sale_date FROM clean_online_sales
)
WHERE sale_date BETWEEN DATE '2025-07-02' AND DATE '2026-07-01'
  AND member IS NOT NULL AND card IS NOT NULL AND item IS NOT NULL
"""

REMINDER_SALES = f"""
SELECT u.channel, u.member, u.card, u.item, {CODE.format(c='t.category', s='t.subcategory')} AS subcat,
       u.sale_date, u.qty, u.amount
FROM unify_sales u JOIN item_taxonomy t ON u.item = t.item
WHERE u.qty > 0 AND u.amount > 0 AND u.member IS NOT NULL AND u.card IS NOT NULL
  AND {CODE_OK.format(c='t.category', s='t.subcategory')}
  AND (u.sale_date BETWEEN DATE '2025-06-02' AND DATE '2026-07-01'
       OR u.sale_date BETWEEN DATE '2024-07-01' AND DATE '2024-07-31')
"""

SUBCAT_CODE_CENSUS = f"""
SELECT category, subcategory,
       CASE WHEN {CODE_OK.format(c='category', s='subcategory')}
            THEN {CODE.format(c='category', s='subcategory')} END AS subcat,
       count(*) AS lines
FROM store_sales GROUP BY category, subcategory
"""

SALES_FILTER_VOLUME = """
SELECT 'store' AS channel, (SELECT count(*) FROM store_sales) AS read_rows,
       (SELECT count(*) FROM clean_store_sales) AS cleaned,
       (SELECT count(*) FROM reclassify_sales WHERE channel = 'store') AS reclassified,
       (SELECT count(*) FROM training_sales_subcat WHERE channel = 'store') AS in_window
UNION ALL
SELECT 'online', (SELECT count(*) FROM online_sales), (SELECT count(*) FROM clean_online_sales),
       (SELECT count(*) FROM reclassify_sales WHERE channel = 'online'),
       (SELECT count(*) FROM training_sales_subcat WHERE channel = 'online')
"""

DAILY_VISITS = """
SELECT DISTINCT member, card, subcat, sale_date, channel,
       exp(-date_diff('day', sale_date, DATE '2026-07-01') / 180.0) AS weight
FROM training_sales_subcat
"""

ELIGIBLE_MEMBERSHIPS = """
SELECT * FROM memberships
WHERE current_flag = 'Y' AND status IN ('A', 'E', 'P') AND obsolete >= DATE '2026-06-29'
  AND business_type = 0 AND (country IS NULL OR country = 'US')
"""

ELIGIBLE_PRIMARY_CARDS = """
SELECT DISTINCT m.member, c.card, m.created,
       coalesce(c.preferred_club, m.assigned_club, m.issuing_club) AS home_club,
       m.assigned_club, m.issuing_club, m.snapshot_begin, m.snapshot_end, m.status
FROM eligible_memberships m JOIN cards c ON m.member = c.member
WHERE c.current_flag = 'Y' AND c.card_type = 'P'
"""

CLUB_ORDER = ("home_club ASC NULLS LAST, assigned_club ASC NULLS LAST, issuing_club ASC NULLS LAST, "
              "created ASC NULLS LAST, snapshot_end DESC NULLS LAST")

MEMBER_DIRECTORY = f"""
SELECT member, card, created, home_club, assigned_club, issuing_club FROM (
  SELECT *, row_number() OVER (PARTITION BY member
                               ORDER BY snapshot_begin DESC NULLS LAST, card ASC, {CLUB_ORDER}) AS rn
  FROM eligible_primary_cards
) WHERE rn = 1
"""

CARD_DIRECTORY = f"""
SELECT member, card, created, home_club, assigned_club, issuing_club FROM (
  SELECT *, row_number() OVER (PARTITION BY member, card
                               ORDER BY snapshot_begin DESC NULLS LAST, {CLUB_ORDER}) AS rn
  FROM (
    SELECT DISTINCT m.member, c.card, m.created,
           coalesce(c.preferred_club, m.assigned_club, m.issuing_club) AS home_club,
           m.assigned_club, m.issuing_club, m.snapshot_begin, m.snapshot_end, m.status
    FROM eligible_memberships m JOIN cards c ON m.member = c.member
    WHERE c.current_flag = 'Y'
  )
) WHERE rn = 1
"""

ACTIVE_MEMBERS = f"""
SELECT member, card, created FROM (
  SELECT *, row_number() OVER (PARTITION BY member
                               ORDER BY snapshot_begin DESC NULLS LAST, card ASC, {CLUB_ORDER}) AS rn
  FROM eligible_primary_cards WHERE status IN ('A', 'E', 'P')
) WHERE rn = 1
"""

ATTRIBUTE_TO_MEMBERSHIP = """
SELECT DISTINCT v.member, d.card, d.created, v.subcat, v.sale_date, v.channel
FROM (SELECT DISTINCT member, card, subcat, sale_date, channel FROM training_sales_subcat) v
JOIN member_directory d ON v.member = d.member
WHERE v.sale_date >= d.created
"""

ATTRIBUTE_TO_CARD = """
SELECT DISTINCT v.member, v.card, d.created, v.item, v.sale_date, v.channel
FROM (SELECT DISTINCT member, card, item, sale_date, channel FROM training_sales_item) v
JOIN card_directory d ON v.member = d.member AND v.card = d.card
WHERE v.sale_date >= d.created
"""

ATTRIBUTE_KEEP_UNKNOWN = """
SELECT DISTINCT v.member, v.card, d.created, v.subcat, v.sale_date, v.channel
FROM (SELECT DISTINCT member, card, subcat, sale_date, channel FROM training_sales_subcat) v
LEFT JOIN card_directory d ON v.member = d.member AND v.card = d.card
WHERE d.created IS NULL OR v.sale_date >= d.created
"""

REMAP_REPLACED_CARDS = """
SELECT r.member, coalesce(f.final_card, r.card) AS card, r.created, r.subcat, r.sale_date, r.channel
FROM attribute_keep_unknown r
LEFT JOIN (
  SELECT member, card, created, min(final_card) AS final_card
  FROM (SELECT DISTINCT * FROM card_map) GROUP BY member, card, created
) f ON r.member = f.member AND r.card = f.card AND r.created IS NOT DISTINCT FROM f.created
"""

MEMBER_SUBCAT_AFFINITY = f"""
SELECT member, card, created, subcat, sum({UNITS}) / 1e12 AS affinity
FROM attribute_to_membership GROUP BY member, card, created, subcat
"""

CARDHOLDER_SUBCAT_AFFINITY = f"""
SELECT member, card, created, subcat, sum({UNITS}) / 1e12 AS affinity
FROM remap_replaced_cards GROUP BY member, card, created, subcat
"""

MEMBER_ITEM_AFFINITY = f"""
SELECT member, card, created, item, sum({UNITS}) / 1e12 AS affinity FROM (
  SELECT DISTINCT v.member, d.card, d.created, v.item, v.sale_date, v.channel
  FROM (SELECT DISTINCT member, card, item, sale_date, channel FROM training_sales_item) v
  JOIN member_directory d ON v.member = d.member
  WHERE v.sale_date >= d.created
) GROUP BY member, card, created, item
"""

CARDHOLDER_ITEM_AFFINITY = f"""
SELECT member, card, created, item, sum({UNITS}) / 1e12 AS affinity
FROM attribute_to_card GROUP BY member, card, created, item
"""

DECILES = """
SELECT member, card, created, {key},
       CASE WHEN m = 1 THEN 0.1 ELSE greatest(1, CAST(ceil(10.0 * r / (m - 1)) AS BIGINT)) / 10.0 END AS decile
FROM (
  SELECT *, count(*) OVER (PARTITION BY {key}) AS m,
         rank() OVER (PARTITION BY {key} ORDER BY round(affinity * 1e12)) - 1 AS r
  FROM {source}
)
"""

WEEKDAY_PROFILE = """
SELECT item,
""" + ",\n".join(
    f"  coalesce(max(CASE WHEN day = {d} THEN factor END) / 7.0, 0.0) AS {n}"
    for d, n in ((2, "mon"), (3, "tue"), (4, "wed"), (5, "thu"), (6, "fri"), (7, "sat"), (1, "sun"))
) + """
FROM weekday_factors WHERE day BETWEEN 1 AND 7 GROUP BY item
"""

MONTHLY_SUBCAT_PROFILE = """
SELECT subcat,
""" + ",\n".join(
    f"  coalesce(max(CASE WHEN month(month_start) = {m} THEN factor END), 0.0) AS m{m}" for m in range(1, 13)
) + """
FROM subcat_seasonality
WHERE month_start BETWEEN DATE '2025-06-06' AND DATE '2026-06-01' AND day(month_start) = 1
GROUP BY subcat
"""

SIMILARITY_SLICE = """
SELECT anchor, target, max(sim) AS sim FROM subcat_similarity
WHERE region = 'all' AND member_type = 'all' AND level = 'overall' AND weights = '1&1'
  AND ds = DATE '2026-06-28' AND anchor <> target
GROUP BY anchor, target
"""

TARGET_VOCABULARY = "SELECT DISTINCT target FROM similarity_slice"

PET_CODES = "('0810', '0812', '0850', '0815', '0822', '0855', '0820')"

RULE_FILTERED_EDGES = f"""
SELECT anchor, target, CASE WHEN substr(target, 1, 2) = '03' THEN sim * 0.5 ELSE sim END AS sim
FROM similarity_slice
WHERE substr(anchor, 1, 2) NOT IN ('35', '73', '81', '82', '84', '87')
  AND substr(target, 1, 2) NOT IN ('35', '73', '81', '82', '84', '87')
  AND anchor NOT IN ('5612', '3898', '4811', '9420', '4030', '5832', '0490',
                     '0132', '0470', '9410', '0445', '5630', '0460', '0467')
  AND (substr(anchor, 1, 2) <> '08' OR anchor IN {PET_CODES})
  AND (substr(target, 1, 2) <> '08' OR target IN {PET_CODES})
"""

CROSS_GROUP_BLOCK = """
SELECT * FROM rule_filtered_edges
WHERE NOT (anchor IN ('0810', '0812', '0850') AND target IN ('0815', '0822', '0855', '0820'))
  AND NOT (anchor IN ('0815', '0822', '0855', '0820') AND target IN ('0810', '0812', '0850'))
"""

ITEM_NEIGHBOURS = """
SELECT anchor, target, sim FROM (
  SELECT anchor, target, sim, rank() OVER (PARTITION BY anchor ORDER BY sim DESC) AS rk
  FROM item_similarity
  WHERE ds = DATE '2026-06-28' AND region = 'all' AND member_type = 'all'
    AND anchor % 50 <> 0 AND target % 50 <> 0
) WHERE rk <= 1
"""

ANCHOR_SEASONALITY_EDGES = """
SELECT n.anchor, n.target, n.sim, f.factor, n.sim * f.factor AS w
FROM item_neighbours n
JOIN (SELECT item, max(factor) AS factor FROM item_seasonality
      WHERE month_start = DATE '2025-07-01' GROUP BY item) f ON n.anchor = f.item
"""

SUBCAT_IDF = """
SELECT subcat,
       ln((SELECT count(*) FROM (SELECT DISTINCT member, card, created FROM member_subcat_affinity))
          / CAST(count(*) AS DOUBLE)) AS idf
FROM member_subcat_affinity GROUP BY subcat
"""

TARGET_SEASONALITY_FACTOR = """
SELECT v.target, coalesce(p.m7, 1.0) AS factor
FROM target_vocabulary v LEFT JOIN monthly_subcat_profile p ON v.target = p.subcat
"""

CLUB_AVAILABILITY = """
SELECT DISTINCT s.item, s.club
FROM club_stock s JOIN item_master i ON s.item = i.item
WHERE s.ds = DATE '2026-06-30' AND i.ds = DATE '2026-06-30' AND s.status IN ('A', 'S', 'C', 'O')
  AND i.category IS NOT NULL
  AND (i.category IN (79, 76, 72, 77, 93, 84, 56, 48, 85, 97, 91, 27, 88) OR s.on_hand > 0)
"""

CLUB_ITEM_POPULARITY = f"""
SELECT c.club, {CODE.format(c='t.category', s='t.subcategory')} AS subcat, c.item, count(*) AS lines
FROM credit_online_to_clubs c JOIN item_taxonomy t ON c.item = t.item
WHERE c.sale_date BETWEEN DATE '2025-07-02' AND DATE '2026-07-01'
  AND c.member IS NOT NULL AND c.card IS NOT NULL AND {CODE_OK.format(c='t.category', s='t.subcategory')}
GROUP BY 1, 2, 3
"""

RANK_CLUB_ITEMS = """
SELECT club, subcat, item,
       CAST(row_number() OVER (PARTITION BY club, subcat ORDER BY lines DESC, item) AS INTEGER) AS rank
FROM club_item_popularity
"""

BEST_AVAILABLE_ITEM = """
SELECT club, subcat, arg_min(item, rank) AS item, min(rank) AS rank
FROM rank_club_items r
WHERE EXISTS (SELECT 1 FROM club_availability a WHERE a.item = r.item AND a.club = r.club)
GROUP BY club, subcat
"""

RANK_GLOBAL_ITEMS = """
SELECT subcat, item, lines,
       CAST(row_number() OVER (PARTITION BY subcat ORDER BY lines DESC, item) AS INTEGER) AS rank
FROM (SELECT subcat, item, sum(lines) AS lines FROM club_item_popularity GROUP BY subcat, item)
"""

TOTALS = """
SELECT v.member, d.card, d.created, v.subcat, v.item,
       count(*) FILTER (WHERE v.sale_date < DATE '2025-07-02') AS before_visits,
       coalesce(CAST(sum(v.qty) FILTER (WHERE v.sale_date < DATE '2025-07-02') AS DOUBLE), 0.0) AS before_qty,
       coalesce(CAST(sum(v.spend) FILTER (WHERE v.sale_date < DATE '2025-07-02') AS DOUBLE), 0.0) AS before_spend,
       count(*) FILTER (WHERE v.sale_date >= DATE '2025-07-02') AS after_visits,
       coalesce(CAST(sum(v.qty) FILTER (WHERE v.sale_date >= DATE '2025-07-02') AS DOUBLE), 0.0) AS after_qty,
       coalesce(CAST(sum(v.spend) FILTER (WHERE v.sale_date >= DATE '2025-07-02') AS DOUBLE), 0.0) AS after_spend
FROM (SELECT member, card, subcat, item, sale_date, sum(CAST(qty AS DECIMAL(38, 6))) AS qty,
             sum(CAST(amount AS DECIMAL(38, 6))) AS spend
      FROM reminder_sales GROUP BY member, card, subcat, item, sale_date) v
JOIN {directory} d ON {on}
WHERE v.sale_date >= d.created
GROUP BY v.member, d.card, d.created, v.subcat, v.item
"""

PURCHASE_TOTALS = TOTALS.format(directory="member_directory", on="v.member = d.member")
CARD_PURCHASE_TOTALS = TOTALS.format(directory="card_directory", on="v.member = d.member AND v.card = d.card")

PREFERENCE_LISTS = """
SELECT member, card, created, subcat,
  coalesce(list({'item': item, 'visits': before_visits, 'qty': before_qty, 'spend': before_spend}
                ORDER BY before_visits DESC, item) FILTER (WHERE before_visits > 0),
           []) AS "before",
  coalesce(list({'item': item, 'visits': after_visits, 'qty': after_qty, 'spend': after_spend}
                ORDER BY after_visits DESC, item) FILTER (WHERE after_visits > 0),
           []) AS "after"
FROM purchase_totals GROUP BY member, card, created, subcat
"""

RANK_SHOPPER_ITEMS = """
SELECT member, card, created, subcat, item, before_visits + after_visits AS visits,
       CAST(row_number() OVER (PARTITION BY member, card, created, subcat
                               ORDER BY before_visits + after_visits DESC, item) AS INTEGER) AS rank
FROM purchase_totals
"""

EXPAND_CANDIDATES = """
SELECT d.member, d.card, d.created, d.subcat AS anchor, e.target, d.decile * e.sim AS v
FROM affinity_deciles d JOIN rule_filtered_edges e ON d.subcat = e.anchor
"""

TOP_CANDIDATES_PER_ANCHOR = """
SELECT member, card, created, anchor, target, v FROM (
  SELECT *, rank() OVER (PARTITION BY member, card, created, anchor ORDER BY v DESC) AS rk
  FROM expand_candidates
) WHERE rk <= 1
"""

BOUGHT = ("EXISTS (SELECT 1 FROM {deciles} d WHERE d.member = s.member AND d.card = s.card "
          "AND d.created IS NOT DISTINCT FROM s.created AND d.subcat = s.subcat)")

SCORED = """
SELECT s.member, s.card, s.created, s.subcat, s.score{anchor_out} FROM (
  SELECT b.member, b.card, b.created, b.target AS subcat, b.score * coalesce(f.factor, 1.0) AS score{anchor_in}
  FROM ({best}) b LEFT JOIN target_seasonality_factor f ON b.target = f.target
) s
WHERE {purchase} {bought} AND s.score > {threshold}
"""

WEIGHTED_MAX = """
SELECT d.member, d.card, d.created, e.target, max(d.decile * e.sim) AS score,
       first(d.subcat ORDER BY d.decile * e.sim DESC, d.subcat) AS anchor
FROM {deciles} d JOIN rule_filtered_edges e ON d.subcat = e.anchor
GROUP BY d.member, d.card, d.created, e.target
"""

PLAIN_MAX = """
SELECT d.member, d.card, d.created, e.target, max(e.sim) AS score,
       first(d.subcat ORDER BY e.sim DESC, d.subcat) AS anchor
FROM {deciles} d JOIN rule_filtered_edges e ON d.subcat = e.anchor
GROUP BY d.member, d.card, d.created, e.target
"""

IDF_WEIGHTED = """
SELECT d.member, d.card, d.created, d.subcat, d.decile * coalesce(i.idf, 0.0) AS decile
FROM affinity_deciles d LEFT JOIN subcat_idf i ON d.subcat = i.subcat
"""

WEIGHTED_MEAN = """
SELECT n.member, n.card, n.created, n.target, n.num / h.den AS score FROM (
  SELECT d.member, d.card, d.created, e.target, CAST(sum(CAST(d.decile * e.sim AS DECIMAL(38, 18))) AS DOUBLE) AS num
  FROM {weights} d JOIN rule_filtered_edges e ON d.subcat = e.anchor
  GROUP BY d.member, d.card, d.created, e.target
) n JOIN (
  SELECT member, card, created, CAST(sum(CAST(decile AS DECIMAL(38, 18))) AS DOUBLE) AS den FROM {weights}
  WHERE subcat IN (SELECT anchor FROM similarity_slice UNION SELECT target FROM similarity_slice)
  GROUP BY member, card, created
) h ON n.member = h.member AND n.card = h.card AND n.created IS NOT DISTINCT FROM h.created
WHERE h.den <> 0
"""

IDF_MAX = """
SELECT d.member, d.card, d.created, e.target, max(d.decile * e.sim) AS score,
       first(d.subcat ORDER BY d.decile * e.sim DESC, d.subcat) AS anchor
FROM idf_weighted_deciles d JOIN rule_filtered_edges e ON d.subcat = e.anchor
GROUP BY d.member, d.card, d.created, e.target
"""


def _scored(best: str, deciles: str, threshold: str, purchase: str = "NOT", anchor: bool = True) -> str:
    return SCORED.format(
        best=best, bought=BOUGHT.format(deciles=deciles), purchase=purchase, threshold=threshold,
        anchor_in=", b.anchor" if anchor else "", anchor_out=", s.anchor" if anchor else "",
    )


SUBCAT_MEMBER_SCORES = _scored(WEIGHTED_MAX.format(deciles="affinity_deciles"), "affinity_deciles", "1e-12")
SUBCAT_CARDHOLDER_SCORES = _scored(WEIGHTED_MAX.format(deciles="cardholder_subcat_deciles"),
                                   "cardholder_subcat_deciles", "1e-3")
SCORE_MAX = _scored(PLAIN_MAX.format(deciles="affinity_deciles"), "affinity_deciles", "1e-12")
SCORE_WEIGHTED_MEAN = _scored(WEIGHTED_MEAN.format(weights="affinity_deciles"), "affinity_deciles", "1e-12",
                              anchor=False)
SMOOTHED_DECILES = "SELECT member, card, created, subcat, (decile + 1) / 2 AS decile FROM affinity_deciles"
SCORE_SMOOTHED_MEAN = _scored(WEIGHTED_MEAN.format(weights="smoothed_deciles"), "affinity_deciles", "1e-12",
                              anchor=False)
SCORE_IDF_MEAN = _scored(WEIGHTED_MEAN.format(weights="idf_weighted_deciles"), "affinity_deciles", "1e-12",
                         anchor=False)
SCORE_IDF_MAX = _scored(IDF_MAX, "affinity_deciles", "1e-12")
KEEP_PURCHASED = _scored(WEIGHTED_MAX.format(deciles="affinity_deciles"), "affinity_deciles", "1e-12",
                         purchase="")
UNTHRESHOLDED_MEMBER_SCORES = _scored(WEIGHTED_MAX.format(deciles="affinity_deciles"), "affinity_deciles",
                                      "-1e300")

WEIGHT_BY_TARGET_IDF = """
SELECT member, card, created, subcat, score, anchor FROM (
  SELECT s.member, s.card, s.created, s.subcat, s.score * coalesce(i.idf, 0.0) AS score, s.anchor
  FROM unthresholded_member_scores s LEFT JOIN subcat_idf i ON s.subcat = i.subcat
) WHERE score > 1e-12
"""

BOOST = """
SELECT s.member, s.card, s.created, s.subcat,
       CASE WHEN EXISTS (SELECT 1 FROM {totals} p WHERE p.member = s.member AND p.card = s.card
                         AND p.created = s.created AND p.subcat = s.subcat AND p.before_visits > 0)
            THEN s.score + 0.2 ELSE s.score END AS score
FROM {scores} s
"""

BOOST_REMINDERS = BOOST.format(totals="purchase_totals", scores="subcat_member_scores")
CARDHOLDER_BOOST = BOOST.format(totals="card_purchase_totals", scores="subcat_cardholder_scores")

SCOPE = "SELECT * FROM {src} WHERE subcat IN (SELECT target FROM target_vocabulary WHERE substr(target, 1, 2) <> '25')"
SCOPE_SCORES = SCOPE.format(src="boost_reminders")
CARDHOLDER_SCOPE = SCOPE.format(src="cardholder_boost")

SCALE = ("SELECT member, card, created, subcat, score * 0.3 / (SELECT max(score) FROM {src}) AS score "
         "FROM {src}")
ADJUSTED_SUBCAT_MEMBER_SCORES = SCALE.format(src="scope_scores")
ADJUSTED_SUBCAT_CARDHOLDER_SCORES = SCALE.format(src="cardholder_scope")

ACTIVE_MEMBER_SCORES = """
SELECT DISTINCT member, created, subcat, score FROM adjusted_subcat_member_scores s
WHERE EXISTS (SELECT 1 FROM active_members a WHERE a.member = s.member AND a.created IS NOT DISTINCT FROM s.created)
"""

SCORE_MEAN = """
SELECT 'member' AS score_set, count(*) AS n_scores, avg(score) AS mean FROM adjusted_subcat_member_scores
UNION ALL
SELECT 'cardholder', count(*), avg(score) FROM adjusted_subcat_cardholder_scores
"""

SCORE_DISTRIBUTION = """
SELECT count(*) AS n_scores, min(score) AS min_score, quantile_cont(score, 0.25) AS p25,
       quantile_cont(score, 0.5) AS p50, quantile_cont(score, 0.75) AS p75, max(score) AS max_score,
       var_pop(score) AS variance
FROM adjusted_subcat_member_scores
"""

SHORTLIST = """
SELECT member, card, created, subcat, score FROM (
  SELECT *, row_number() OVER (PARTITION BY member, card, created ORDER BY score DESC, subcat) AS rn
  FROM adjusted_subcat_cardholder_scores
) WHERE rn <= 100
"""

ASSIGN = """
SELECT s.member, s.card, s.created, s.subcat, s.score, d.home_club AS club, b.item
FROM {scores} s
JOIN {directory} d ON s.member = d.member AND s.card = d.card AND s.created = d.created
JOIN best_available_item b ON b.club = d.home_club AND b.subcat = s.subcat
"""

ASSIGN_CLUB_ITEM = ASSIGN.format(scores="adjusted_subcat_member_scores", directory="member_directory")
CARDHOLDER_ASSIGNED = ASSIGN.format(scores="shortlist", directory="card_directory")

EXPAND_CLUB_ITEMS = """
SELECT s.member, s.card, s.created, s.subcat, r.item, r.rank, s.score + 1e-8 / r.rank AS score
FROM adjusted_subcat_member_scores s
JOIN member_directory d ON s.member = d.member AND s.card = d.card AND s.created = d.created
JOIN rank_club_items r ON r.club = d.home_club AND r.subcat = s.subcat
WHERE EXISTS (SELECT 1 FROM club_availability a WHERE a.item = r.item AND a.club = r.club)
"""

FEED = """
SELECT r.member, r.card, r.created, CAST(r.rank AS INTEGER) AS rank, r.item, r.description, r.category,
       r.subcategory, r.shelf_number, r.product_id, r.score,
       coalesce(w.mon, 1 / 7.0) AS mon, coalesce(w.tue, 1 / 7.0) AS tue, coalesce(w.wed, 1 / 7.0) AS wed,
       coalesce(w.thu, 1 / 7.0) AS thu, coalesce(w.fri, 1 / 7.0) AS fri, coalesce(w.sat, 1 / 7.0) AS sat,
       coalesce(w.sun, 1 / 7.0) AS sun
FROM (
  SELECT *, row_number() OVER (PARTITION BY member, card, created ORDER BY {order}) AS rank FROM (
    SELECT *, row_number() OVER (PARTITION BY member, card, created, category ORDER BY {order}) AS rc
    FROM ({rows})
  ) WHERE rc <= 3
) r LEFT JOIN weekday_profile w ON r.item = w.item
WHERE r.rank <= 30
"""

SUBCAT_FEED_ROWS = """
SELECT s.*, TRY_CAST(substr(s.subcat, 1, 2) AS INTEGER) AS category,
       TRY_CAST(substr(s.subcat, 3, 2) AS INTEGER) AS subcategory, c.description, c.shelf_number, c.product_id
FROM {src} s JOIN item_catalog c ON s.item = c.item
"""

MEMBER_FEED_ROWS = FEED.format(order="score DESC, subcat, item",
                               rows=SUBCAT_FEED_ROWS.format(src="assign_club_item"))
CARDHOLDER_FEED_ROWS = FEED.format(order="score DESC, subcat, item",
                                   rows=SUBCAT_FEED_ROWS.format(src="cardholder_assigned"))
ITEM_FEED_ROWS = FEED.format(order="score DESC, item", rows="""
SELECT s.*, c.category, c.subcategory, c.description, c.shelf_number, c.product_id
FROM item_member_scores s JOIN item_catalog c ON s.item = c.item
""")

EXPLAIN_MEMBER_FEED = """
SELECT f.member, f.card, f.created, f.rank, f.item, a.subcat, s.anchor, p.after[1].item AS anchor_item,
       c.description AS anchor_description, coalesce(len(l.before) > 0, false) AS reminder
FROM member_feed_rows f
JOIN assign_club_item a ON a.member = f.member AND a.card = f.card AND a.created = f.created AND a.item = f.item
  AND a.score = f.score AND TRY_CAST(substr(a.subcat, 1, 2) AS INTEGER) = f.category
  AND TRY_CAST(substr(a.subcat, 3, 2) AS INTEGER) = f.subcategory
LEFT JOIN subcat_member_scores s ON s.member = f.member AND s.card = f.card AND s.created = f.created AND s.subcat = a.subcat
LEFT JOIN preference_lists p ON p.member = f.member AND p.card = f.card AND p.created = f.created AND p.subcat = s.anchor
LEFT JOIN preference_lists l ON l.member = f.member AND l.card = f.card AND l.created = f.created AND l.subcat = a.subcat
LEFT JOIN item_catalog c ON c.item = p.after[1].item
"""

CLUB_ASSORTMENT_GAPS = """
SELECT w.club, w.subcat, w.members, r.item, k.status, k.on_hand
FROM (
  SELECT d.home_club AS club, s.subcat, count(*) AS members
  FROM (
    SELECT *, row_number() OVER (PARTITION BY member, card, created ORDER BY score DESC, subcat) AS place FROM (
      SELECT *, row_number() OVER (PARTITION BY member, card, created, substr(subcat, 1, 2) ORDER BY score DESC, subcat) AS nth
      FROM adjusted_subcat_member_scores
    ) WHERE nth <= 3
  ) s JOIN member_directory d ON s.member = d.member AND s.card = d.card AND s.created = d.created
  WHERE s.place <= 30 AND d.home_club IS NOT NULL
  GROUP BY d.home_club, s.subcat
) w
LEFT JOIN rank_club_items r ON r.club = w.club AND r.subcat = w.subcat AND r.rank = 1
LEFT JOIN (SELECT DISTINCT item, club, status, on_hand FROM club_stock WHERE ds = DATE '2026-06-30') k
  ON k.item = r.item AND k.club = w.club
WHERE NOT EXISTS (SELECT 1 FROM best_available_item b WHERE b.club = w.club AND b.subcat = w.subcat)
"""

BREADTH = """
SELECT a.member, a.card, a.created, t.category, count(DISTINCT a.item) AS items
FROM {affinity} a JOIN item_taxonomy t ON a.item = t.item
WHERE t.category IS NOT NULL GROUP BY a.member, a.card, a.created, t.category
"""

CATEGORY_BREADTH = BREADTH.format(affinity="member_item_affinity")
CARDHOLDER_CATEGORY_BREADTH = BREADTH.format(affinity="cardholder_item_affinity")

ITEM_SCORES = """
SELECT x.member, x.card, x.created, x.target AS item, x.score FROM (
  SELECT b.member, b.card, b.created, b.target, b.score * (1 + coalesce(cb.items, 0)) AS score
  FROM (
    SELECT d.member, d.card, d.created, e.target, max(d.decile * e.w) AS score
    FROM {deciles} d JOIN anchor_seasonality_edges e ON d.item = e.anchor
    GROUP BY d.member, d.card, d.created, e.target
  ) b
  LEFT JOIN item_taxonomy t ON b.target = t.item
  LEFT JOIN {breadth} cb ON cb.member = b.member AND cb.card = b.card
       AND cb.created IS NOT DISTINCT FROM b.created AND cb.category = t.category
) x
WHERE NOT EXISTS (SELECT 1 FROM {deciles} d WHERE d.member = x.member AND d.card = x.card
                  AND d.created IS NOT DISTINCT FROM x.created AND d.item = x.target)
"""

ITEM_MEMBER_SCORES = ITEM_SCORES.format(deciles="member_item_deciles", breadth="category_breadth")
ITEM_CARDHOLDER_SCORES = ITEM_SCORES.format(deciles="cardholder_item_deciles",
                                            breadth="cardholder_category_breadth")

PUBLISH_ITEM_AFFINITY_PARTITION = "SELECT *, '2026-07-02' AS run_date FROM member_item_deciles"

SAMPLE_MEMBER_PREFERENCES = """
SELECT * FROM preference_lists
WHERE member IN (70000000001, 1) OR member IN (SELECT member FROM member_directory ORDER BY member LIMIT 10)
"""

INSPECT_SCORES = """
SELECT pos, member, card, created, subcat, score FROM (
  SELECT *, CAST(row_number() OVER (ORDER BY score DESC, subcat) AS INTEGER) AS pos
  FROM adjusted_subcat_member_scores WHERE member = 70000000001
) WHERE pos <= 20
"""

SHOPPER_KEY_ROUNDTRIP = """
SELECT member, card, created,
       CAST(member AS VARCHAR) || '_' || CAST(card AS VARCHAR) || '_' || coalesce(strftime(created, '%Y-%m-%d'), '')
         AS shopper_key,
       member AS member2, card AS card2, created AS created2
FROM card_directory
"""

BASKET_KEYS = f"""
SELECT DISTINCT grain, key, basket, sale_date FROM (
  SELECT g.grain, l.basket, l.sale_date,
         CASE WHEN g.grain = 'item' THEN CAST(l.item AS VARCHAR)
              WHEN {CODE_OK.format(c='t.category', s='t.subcategory')}
              THEN {CODE.format(c='t.category', s='t.subcategory')} END AS key
  FROM (SELECT 's' || visit AS basket, item, sale_date FROM clean_store_sales
        UNION ALL SELECT 'o' || trim(order_id), item, sale_date FROM clean_online_sales) l
  CROSS JOIN (VALUES ('item'), ('subcat')) AS g(grain)
  LEFT JOIN item_taxonomy t ON l.item = t.item
  WHERE l.sale_date BETWEEN DATE '{{start}}' AND DATE '{{end}}'
) WHERE key IS NOT NULL
"""

BUILD_SIMILARITY_SNAPSHOT = """
SELECT p.*, p.raw / sqrt(CAST(a.n AS DOUBLE) * t.n) AS cosine
FROM (SELECT x.grain, x.key AS anchor, y.key AS target, count(DISTINCT x.basket) AS raw
      FROM basket_keys_to_run_date x JOIN basket_keys_to_run_date y
        ON x.grain = y.grain AND x.basket = y.basket AND x.key <> y.key
      GROUP BY ALL) p
JOIN (SELECT grain, key, count(DISTINCT basket) AS n FROM basket_keys_to_run_date GROUP BY ALL) a
  ON a.grain = p.grain AND a.key = p.anchor
JOIN (SELECT grain, key, count(DISTINCT basket) AS n FROM basket_keys_to_run_date GROUP BY ALL) t
  ON t.grain = p.grain AND t.key = p.target
"""

BUILD_CALENDAR_FACTORS = """
SELECT calendar, grain, key, period, visits,
       CASE calendar WHEN 'month' THEN 12.0 ELSE 7.0 END * visits
         / sum(visits) OVER (PARTITION BY calendar, grain, key) AS factor
FROM (SELECT 'month' AS calendar, grain, key, month(sale_date) AS period, count(*) AS visits
      FROM basket_keys_in_whole_months GROUP BY ALL
      UNION ALL
      SELECT 'weekday', grain, key, dayofweek(sale_date) + 1, count(*)
      FROM basket_keys_in_whole_months WHERE grain = 'item' GROUP BY ALL)
"""

# name: (sql, stages it reads)
STAGES: dict[str, tuple[str, tuple[str, ...]]] = {
    "clean_store_sales": (CLEAN_STORE_SALES, ()),
    "clean_online_sales": (CLEAN_ONLINE_SALES, ()),
    "item_taxonomy": (ITEM_TAXONOMY, ()),
    "item_catalog": (ITEM_CATALOG, ()),
    "unify_sales": (UNIFY_SALES, ("clean_store_sales", "clean_online_sales")),
    "credit_online_to_clubs": (CREDIT_ONLINE_TO_CLUBS, ("clean_store_sales", "clean_online_sales")),
    "reclassify_sales": (RECLASSIFY_SALES, ("clean_store_sales", "clean_online_sales", "item_taxonomy")),
    "training_sales_subcat": (TRAINING_SALES_SUBCAT, ("reclassify_sales",)),
    "training_sales_item": (TRAINING_SALES_ITEM, ("clean_store_sales", "clean_online_sales")),
    "reminder_sales": (REMINDER_SALES, ("unify_sales", "item_taxonomy")),
    "subcat_code_census": (SUBCAT_CODE_CENSUS, ()),
    "sales_filter_volume": (SALES_FILTER_VOLUME, ("clean_store_sales", "clean_online_sales", "reclassify_sales",
                                                  "training_sales_subcat")),
    "daily_visits": (DAILY_VISITS, ("training_sales_subcat",)),
    "eligible_memberships": (ELIGIBLE_MEMBERSHIPS, ()),
    "eligible_primary_cards": (ELIGIBLE_PRIMARY_CARDS, ("eligible_memberships",)),
    "member_directory": (MEMBER_DIRECTORY, ("eligible_primary_cards",)),
    "card_directory": (CARD_DIRECTORY, ("eligible_memberships",)),
    "active_members": (ACTIVE_MEMBERS, ("eligible_primary_cards",)),
    "attribute_to_membership": (ATTRIBUTE_TO_MEMBERSHIP, ("training_sales_subcat", "member_directory")),
    "attribute_to_card": (ATTRIBUTE_TO_CARD, ("training_sales_item", "card_directory")),
    "attribute_keep_unknown": (ATTRIBUTE_KEEP_UNKNOWN, ("training_sales_subcat", "card_directory")),
    "remap_replaced_cards": (REMAP_REPLACED_CARDS, ("attribute_keep_unknown",)),
    "member_subcat_affinity": (MEMBER_SUBCAT_AFFINITY, ("attribute_to_membership",)),
    "cardholder_subcat_affinity": (CARDHOLDER_SUBCAT_AFFINITY, ("remap_replaced_cards",)),
    "member_item_affinity": (MEMBER_ITEM_AFFINITY, ("training_sales_item", "member_directory")),
    "cardholder_item_affinity": (CARDHOLDER_ITEM_AFFINITY, ("attribute_to_card",)),
    "affinity_deciles": (DECILES.format(key="subcat", source="member_subcat_affinity"),
                         ("member_subcat_affinity",)),
    "cardholder_subcat_deciles": (DECILES.format(key="subcat", source="cardholder_subcat_affinity"),
                                  ("cardholder_subcat_affinity",)),
    "member_item_deciles": (DECILES.format(key="item", source="member_item_affinity"), ("member_item_affinity",)),
    "cardholder_item_deciles": (DECILES.format(key="item", source="cardholder_item_affinity"),
                                ("cardholder_item_affinity",)),
    "weekday_profile": (WEEKDAY_PROFILE, ()),
    "monthly_subcat_profile": (MONTHLY_SUBCAT_PROFILE, ()),
    "similarity_slice": (SIMILARITY_SLICE, ()),
    "target_vocabulary": (TARGET_VOCABULARY, ("similarity_slice",)),
    "rule_filtered_edges": (RULE_FILTERED_EDGES, ("similarity_slice",)),
    "cross_group_block": (CROSS_GROUP_BLOCK, ("rule_filtered_edges",)),
    "item_neighbours": (ITEM_NEIGHBOURS, ()),
    "anchor_seasonality_edges": (ANCHOR_SEASONALITY_EDGES, ("item_neighbours",)),
    "subcat_idf": (SUBCAT_IDF, ("member_subcat_affinity",)),
    "target_seasonality_factor": (TARGET_SEASONALITY_FACTOR, ("target_vocabulary", "monthly_subcat_profile")),
    "club_availability": (CLUB_AVAILABILITY, ()),
    "club_item_popularity": (CLUB_ITEM_POPULARITY, ("credit_online_to_clubs", "item_taxonomy")),
    "rank_club_items": (RANK_CLUB_ITEMS, ("club_item_popularity",)),
    "best_available_item": (BEST_AVAILABLE_ITEM, ("rank_club_items", "club_availability")),
    "rank_global_items": (RANK_GLOBAL_ITEMS, ("club_item_popularity",)),
    "purchase_totals": (PURCHASE_TOTALS, ("reminder_sales", "member_directory")),
    "card_purchase_totals": (CARD_PURCHASE_TOTALS, ("reminder_sales", "card_directory")),
    "preference_lists": (PREFERENCE_LISTS, ("purchase_totals",)),
    "rank_shopper_items": (RANK_SHOPPER_ITEMS, ("purchase_totals",)),
    "expand_candidates": (EXPAND_CANDIDATES, ("affinity_deciles", "rule_filtered_edges")),
    "top_candidates_per_anchor": (TOP_CANDIDATES_PER_ANCHOR, ("expand_candidates",)),
    "subcat_member_scores": (SUBCAT_MEMBER_SCORES, ("affinity_deciles", "rule_filtered_edges",
                                                    "target_seasonality_factor")),
    "subcat_cardholder_scores": (SUBCAT_CARDHOLDER_SCORES, ("cardholder_subcat_deciles", "rule_filtered_edges",
                                                            "target_seasonality_factor")),
    "score_max": (SCORE_MAX, ("affinity_deciles", "rule_filtered_edges", "target_seasonality_factor")),
    "score_weighted_mean": (SCORE_WEIGHTED_MEAN, ("affinity_deciles", "rule_filtered_edges", "similarity_slice",
                                                  "target_seasonality_factor")),
    "smoothed_deciles": (SMOOTHED_DECILES, ("affinity_deciles",)),
    "score_smoothed_mean": (SCORE_SMOOTHED_MEAN, ("affinity_deciles", "smoothed_deciles", "rule_filtered_edges",
                                                  "similarity_slice", "target_seasonality_factor")),
    "idf_weighted_deciles": (IDF_WEIGHTED, ("affinity_deciles", "subcat_idf")),
    "score_idf_mean": (SCORE_IDF_MEAN, ("affinity_deciles", "idf_weighted_deciles", "rule_filtered_edges",
                                        "similarity_slice", "target_seasonality_factor")),
    "score_idf_max": (SCORE_IDF_MAX, ("affinity_deciles", "idf_weighted_deciles", "rule_filtered_edges",
                                      "target_seasonality_factor")),
    "unthresholded_member_scores": (UNTHRESHOLDED_MEMBER_SCORES, ("affinity_deciles", "rule_filtered_edges",
                                                                  "target_seasonality_factor")),
    "weight_by_target_idf": (WEIGHT_BY_TARGET_IDF, ("unthresholded_member_scores", "subcat_idf")),
    "keep_purchased": (KEEP_PURCHASED, ("affinity_deciles", "rule_filtered_edges", "target_seasonality_factor")),
    "boost_reminders": (BOOST_REMINDERS, ("subcat_member_scores", "purchase_totals")),
    "cardholder_boost": (CARDHOLDER_BOOST, ("subcat_cardholder_scores", "card_purchase_totals")),
    "scope_scores": (SCOPE_SCORES, ("boost_reminders", "target_vocabulary")),
    "cardholder_scope": (CARDHOLDER_SCOPE, ("cardholder_boost", "target_vocabulary")),
    "adjusted_subcat_member_scores": (ADJUSTED_SUBCAT_MEMBER_SCORES, ("scope_scores",)),
    "adjusted_subcat_cardholder_scores": (ADJUSTED_SUBCAT_CARDHOLDER_SCORES, ("cardholder_scope",)),
    "active_member_scores": (ACTIVE_MEMBER_SCORES, ("adjusted_subcat_member_scores", "active_members")),
    "score_mean": (SCORE_MEAN, ("adjusted_subcat_member_scores", "adjusted_subcat_cardholder_scores")),
    "score_distribution": (SCORE_DISTRIBUTION, ("adjusted_subcat_member_scores",)),
    "shortlist": (SHORTLIST, ("adjusted_subcat_cardholder_scores",)),
    "assign_club_item": (ASSIGN_CLUB_ITEM, ("adjusted_subcat_member_scores", "member_directory",
                                            "best_available_item")),
    "cardholder_assigned": (CARDHOLDER_ASSIGNED, ("shortlist", "card_directory", "best_available_item")),
    "expand_club_items": (EXPAND_CLUB_ITEMS, ("adjusted_subcat_member_scores", "member_directory",
                                              "rank_club_items", "club_availability")),
    "member_feed_rows": (MEMBER_FEED_ROWS, ("assign_club_item", "item_catalog", "weekday_profile")),
    "explain_member_feed": (EXPLAIN_MEMBER_FEED, ("member_feed_rows", "assign_club_item", "subcat_member_scores",
                                                  "preference_lists", "item_catalog")),
    "club_assortment_gaps": (CLUB_ASSORTMENT_GAPS, ("adjusted_subcat_member_scores", "member_directory", "rank_club_items",
                                                    "best_available_item")),
    "cardholder_feed_rows": (CARDHOLDER_FEED_ROWS, ("cardholder_assigned", "item_catalog", "weekday_profile")),
    "category_breadth": (CATEGORY_BREADTH, ("member_item_affinity", "item_taxonomy")),
    "cardholder_category_breadth": (CARDHOLDER_CATEGORY_BREADTH, ("cardholder_item_affinity", "item_taxonomy")),
    "item_member_scores": (ITEM_MEMBER_SCORES, ("member_item_deciles", "anchor_seasonality_edges",
                                                "item_taxonomy", "category_breadth")),
    "item_cardholder_scores": (ITEM_CARDHOLDER_SCORES, ("cardholder_item_deciles", "anchor_seasonality_edges",
                                                        "item_taxonomy", "cardholder_category_breadth")),
    "item_feed_rows": (ITEM_FEED_ROWS, ("item_member_scores", "item_catalog", "weekday_profile")),
    "publish_item_affinity_partition": (PUBLISH_ITEM_AFFINITY_PARTITION, ("member_item_deciles",)),
    "sample_member_preferences": (SAMPLE_MEMBER_PREFERENCES, ("preference_lists", "member_directory")),
    "inspect_scores": (INSPECT_SCORES, ("adjusted_subcat_member_scores",)),
    "card_preference_lists": (PREFERENCE_LISTS.replace("purchase_totals", "card_purchase_totals"),
                              ("card_purchase_totals",)),
    "basket_keys_to_run_date": (BASKET_KEYS.format(start="2025-07-02", end="2026-07-01"),
                                ("clean_store_sales", "clean_online_sales", "item_taxonomy")),
    "basket_keys_in_whole_months": (BASKET_KEYS.format(start="2025-07-01", end="2026-06-30"),
                                    ("clean_store_sales", "clean_online_sales", "item_taxonomy")),
    "build_similarity_snapshot": (BUILD_SIMILARITY_SNAPSHOT, ("basket_keys_to_run_date",)),
    "build_calendar_factors": (BUILD_CALENDAR_FACTORS, ("basket_keys_in_whole_months",)),
    "shopper_key_roundtrip": (SHOPPER_KEY_ROUNDTRIP, ("card_directory",)),
}

# Jobs whose result equals another stage's rows.
SAME_AS = {
    "export_flat_feed": "active_member_scores",
    "prepare_shoppers_and_stock": "best_available_item",
    "refresh_side_inputs": "target_vocabulary",
    "stream_member_subcat_affinity": "member_subcat_affinity",
    "stream_club_item_popularity": "club_item_popularity",
    "stream_daily_visits": "daily_visits",
}

# Stages that are helpers, not jobs of their own.
HELPERS = {
    "eligible_memberships", "cardholder_subcat_deciles", "member_item_deciles", "cardholder_item_deciles",
    "card_purchase_totals", "idf_weighted_deciles", "smoothed_deciles", "unthresholded_member_scores", "cardholder_boost",
    "cardholder_scope", "cardholder_assigned", "cardholder_category_breadth",
    "basket_keys_to_run_date", "basket_keys_in_whole_months",
}


def compose(name: str, stages: dict | None = None) -> str:
    """One DuckDB query for stage ``name``: its stages in dependency order as a WITH chain."""
    stages = stages or STAGES
    order: list[str] = []

    def visit(n):
        if n in order:
            return
        for dep in stages[n][1]:
            visit(dep)
        order.append(n)

    visit(name)
    ctes = ",\n".join(f"{n} AS (\n{stages[n][0].strip()}\n)" for n in order)
    return f"WITH {ctes}\nSELECT * FROM {name}"


def reference_sql() -> dict[str, str]:
    """Reference SQL per job name."""
    out = {n: compose(n) for n in STAGES if n not in HELPERS}
    for job, stage in SAME_AS.items():
        out[job] = compose(stage)
    return out
