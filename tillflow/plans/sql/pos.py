"""DuckDB statements that state what the POS jobs return, used to cross-check them.

Each constant reads the input tables as views named after them (``pos_log``,
``pos_store``, ...).  They restate the record rules independently of the
Spark plans: voids are matched on the natural transaction key, ids are built
arithmetically, and so on.
"""

from __future__ import annotations


def _int(x: str) -> str:
    return f"(regexp_full_match({x}, '[+-]?[0-9]+') AND TRY_CAST({x} AS INTEGER) IS NOT NULL)"


def _num(x: str) -> str:
    return (
        f"(regexp_full_match({x}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')"
        f" AND TRY_CAST({x} AS DOUBLE) IS NOT NULL)"
    )


def _ts(x: str) -> str:
    return (
        f"(regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}')"
        f" AND try_strptime({x}, '%Y-%m-%d %H:%M') IS NOT NULL)"
    )


_SPLIT = """
raw AS (SELECT DISTINCT source_file, line_no, line FROM pos_log),
s AS (SELECT source_file, line_no, line, string_split(line, ',') AS f FROM raw)"""

_ITEM_OK = (
    f"f[2] = 'TT' AND len(f) = 11 AND {_int('f[1]')} AND {_int('f[3]')} AND {_int('f[7]')}"
    f" AND {_int('f[9]')} AND {_int('f[10]')} AND {_num('f[5]')} AND {_num('f[6]')} AND {_ts('f[11]')}"
)


def _short_ok(tag: str) -> str:
    return (
        f"f[2] = '{tag}' AND len(f) >= 7 AND {_int('f[1]')} AND {_int('f[5]')}"
        f" AND {_int('f[6]')} AND {_ts('f[7]')}"
    )


_ITEMS = f"""
items AS (
  SELECT source_file, line_no,
         CAST(f[1] AS INTEGER) AS trans_seq, f[2] AS trans_code, CAST(f[3] AS INTEGER) AS scan_seq,
         f[4] AS product_code, CAST(f[5] AS DOUBLE) AS amount, CAST(f[6] AS DOUBLE) AS discount,
         CAST(f[7] AS INTEGER) AS add_remove_flag, f[8] AS store_num, CAST(f[9] AS INTEGER) AS emp_num,
         CAST(f[10] AS INTEGER) AS lane, f[11] AS ts, substr(f[11], 1, 10) AS tx_date
  FROM s WHERE {_ITEM_OK})"""


def _short(tag: str, name: str, code: str) -> str:
    return f"""
{name} AS (
  SELECT source_file, line_no, CAST(f[1] AS INTEGER) AS trans_seq, f[2] AS trans_code,
         f[3] AS {code}, f[4] AS store_num, CAST(f[5] AS INTEGER) AS pos_emp_num,
         CAST(f[6] AS INTEGER) AS lane, f[7] AS ts, substr(f[7], 1, 10) AS tx_date
  FROM s WHERE {_short_ok(tag)})"""


_PROMOS = _short("PP", "promos", "promotion_code")
_CARDS = _short("LL", "cards", "loyalty_card_no")

_SURVIVORS = """
numbered AS (
  SELECT *,
    count(*) FILTER (WHERE add_remove_flag = -1) OVER (PARTITION BY tx_date, store_num, lane, trans_seq, product_code) AS removals,
    count(*) FILTER (WHERE add_remove_flag = 1) OVER (
        PARTITION BY tx_date, store_num, lane, trans_seq, product_code
        ORDER BY scan_seq, source_file, line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS addition_no
  FROM items),
survivors AS (SELECT * FROM numbered WHERE add_remove_flag = 1 AND addition_no > removals)"""


def _tx_id(date: str, store_id: str, lane: str, seq: str) -> str:
    return (
        f"CASE WHEN {store_id} BETWEEN 0 AND 99999 AND {lane} BETWEEN 0 AND 99 AND {seq} BETWEEN 0 AND 9999"
        f" THEN CAST(replace({date}, '-', '') AS BIGINT) * 100000000000 + {store_id} * 1000000"
        f" + {lane} * 10000 + {seq} END"
    )


_FACT = f"""
fact_items AS (
  SELECT {_tx_id('v.tx_date', 'st.store_id', 'v.lane', 'v.trans_seq')} AS tx_id, st.store_id, p.product_id,
         v.emp_num AS emp_id, v.discount AS discount_amt, v.amount AS qty, v.tx_date
  FROM survivors v JOIN pos_store st ON v.store_num = st.store_num
  JOIN pos_product p ON v.product_code = p.product_code),
pp AS (
  SELECT {_tx_id('x.tx_date', 'st.store_id', 'x.lane', 'x.trans_seq')} AS tx_id, pr.promo_code_id
  FROM promos x JOIN pos_store st ON x.store_num = st.store_num
  JOIN pos_promotion pr ON x.promotion_code = pr.promo_code),
ll AS (
  SELECT {_tx_id('x.tx_date', 'st.store_id', 'x.lane', 'x.trans_seq')} AS tx_id, lo.loyalty_member_num
  FROM cards x JOIN pos_store st ON x.store_num = st.store_num
  JOIN pos_loyalty lo ON x.loyalty_card_no = lo.card_no),
fact AS (
  SELECT f.tx_id, f.store_id, f.product_id, ll.loyalty_member_num, pp.promo_code_id, f.emp_id,
         f.discount_amt, f.qty, f.tx_date
  FROM fact_items f
  LEFT JOIN (SELECT * FROM pp WHERE tx_id IS NOT NULL) pp ON f.tx_id = pp.tx_id
  LEFT JOIN (SELECT * FROM ll WHERE tx_id IS NOT NULL) ll ON f.tx_id = ll.tx_id
  WHERE f.tx_id IS NOT NULL)"""


ITEM_RECORDS_SQL = f"""WITH {_SPLIT}, {_ITEMS}
SELECT source_file, line_no, trans_seq, trans_code, scan_seq, product_code, amount, discount,
       add_remove_flag, store_num, emp_num, lane, ts FROM items"""

PROMOTION_RECORDS_SQL = f"""WITH {_SPLIT}, {_PROMOS}
SELECT source_file, line_no, trans_seq, trans_code, promotion_code, store_num, pos_emp_num, lane, ts
FROM promos"""

LOYALTY_RECORDS_SQL = f"""WITH {_SPLIT}, {_CARDS}
SELECT source_file, line_no, trans_seq, trans_code, loyalty_card_no, store_num, pos_emp_num, lane, ts
FROM cards"""

BILLING_RECORDS_SQL = f"""WITH {_SPLIT}
SELECT source_file, line_no, CAST(f[1] AS INTEGER) AS trans_seq, f[3] AS method,
       CAST(CASE WHEN f[3] = 'CASH' THEN CAST(f[4] AS DOUBLE) ELSE CAST(f[5] AS DOUBLE) END AS DECIMAL(12,2)) AS total,
       CASE WHEN f[3] = 'CASH' THEN CAST(CAST(f[5] AS DOUBLE) AS DECIMAL(12,2)) END AS change,
       CASE WHEN f[3] = 'CARD' THEN f[4] END AS masked_card,
       f[6] AS store_num, CAST(f[7] AS INTEGER) AS emp_num, CAST(f[8] AS INTEGER) AS lane, f[9] AS ts
FROM s
WHERE f[2] = 'BB' AND len(f) >= 9 AND f[3] IN ('CASH', 'CARD')
  AND {_int('f[1]')} AND {_int('f[7]')} AND {_int('f[8]')} AND {_ts('f[9]')}
  AND CASE WHEN f[3] = 'CASH' THEN {_num('f[4]')} AND {_num('f[5]')} ELSE {_num('f[5]')} END"""

REJECTED_LINES_SQL = f"""WITH {_SPLIT}
SELECT source_file, line_no, line, 'unreadable' AS reason FROM s
WHERE f[2] IS NULL OR f[2] NOT IN ('TT', 'PP', 'LL', 'BB', 'CC', 'PS', 'PO')
   OR (f[2] = 'TT' AND NOT ({_ITEM_OK}))
   OR (f[2] = 'PP' AND NOT ({_short_ok('PP')}))
   OR (f[2] = 'LL' AND NOT ({_short_ok('LL')}))"""

CANCEL_VOIDS_SQL = f"""WITH {_SPLIT}, {_ITEMS}, {_SURVIVORS}
SELECT source_file, line_no, tx_date, store_num, lane, trans_seq, product_code, scan_seq, amount,
       discount, emp_num, ts FROM survivors"""

NET_LINE_AMOUNTS_SQL = f"""WITH {_SPLIT}, {_ITEMS}
SELECT tx_date, store_num, lane, trans_seq, product_code, sum(amount * add_remove_flag) AS net_amount
FROM items GROUP BY ALL HAVING sum(amount * add_remove_flag) > 0"""

TRANSACTION_IDS_SQL = f"""WITH {_SPLIT}, {_ITEMS}, {_PROMOS}, {_CARDS},
tx AS (SELECT tx_date, store_num, lane, trans_seq FROM items
       UNION SELECT tx_date, store_num, lane, trans_seq FROM promos
       UNION SELECT tx_date, store_num, lane, trans_seq FROM cards)
SELECT tx.tx_date, tx.store_num, tx.lane, tx.trans_seq, st.store_id,
       {_tx_id('tx.tx_date', 'st.store_id', 'tx.lane', 'tx.trans_seq')} AS tx_id
FROM tx JOIN pos_store st ON tx.store_num = st.store_num"""

STORE_LANE_IDS_SQL = f"""WITH {_SPLIT},
pairs AS (SELECT DISTINCT f[8] AS store_num, CAST(f[10] AS INTEGER) AS lane FROM s
          WHERE f[2] = 'TT' AND len(f) = 11 AND {_int('f[10]')})
SELECT DISTINCT st.store_id, p.lane,
       CASE WHEN length(CAST(st.store_id AS VARCHAR)) >= 5 THEN CAST(st.store_id AS VARCHAR)
            ELSE lpad(CAST(st.store_id AS VARCHAR), 5, '0') END
       || CASE WHEN length(CAST(p.lane AS VARCHAR)) >= 2 THEN CAST(p.lane AS VARCHAR)
            ELSE lpad(CAST(p.lane AS VARCHAR), 2, '0') END AS store_lane_id
FROM pairs p JOIN pos_store st ON p.store_num = st.store_num WHERE p.lane >= 0"""

SALES_FACT_SQL = f"""WITH {_SPLIT}, {_ITEMS}, {_PROMOS}, {_CARDS}, {_SURVIVORS}, {_FACT}
SELECT * FROM fact"""

STORE_DAILY_SALES_SQL = f"""WITH {_SPLIT}, {_ITEMS}, {_PROMOS}, {_CARDS}, {_SURVIVORS}, {_FACT}
SELECT store_id, tx_date, count(*) AS lines, count(DISTINCT tx_id) AS transactions,
       CAST(sum(CAST(qty AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS gross,
       CAST(sum(CAST(discount_amt AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS discount,
       CAST(sum(CAST(qty AS DECIMAL(18,2))) - sum(CAST(discount_amt AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS net
FROM fact GROUP BY store_id, tx_date"""

LOYALTY_MEMBER_SALES_SQL = f"""WITH {_SPLIT}, {_ITEMS}, {_PROMOS}, {_CARDS}, {_SURVIVORS}, {_FACT}
SELECT loyalty_member_num, count(DISTINCT tx_id) AS transactions, count(*) AS lines,
       CAST(sum(CAST(qty - discount_amt AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS gross,
       min(tx_date) AS first_date, max(tx_date) AS last_date
FROM fact WHERE loyalty_member_num IS NOT NULL GROUP BY loyalty_member_num"""

LATE_ARRIVALS_SQL = f"""WITH {_SPLIT}, {_ITEMS},
dated AS (SELECT store_num, tx_date,
                 strftime(strptime(split_part(source_file, '/', 2), '%Y%m%d'), '%Y-%m-%d') AS file_date
          FROM items WHERE regexp_full_match(split_part(source_file, '/', 2), '[0-9]{{8}}'))
SELECT store_num, tx_date, file_date,
       CAST(date_diff('day', CAST(tx_date AS DATE), CAST(file_date AS DATE)) AS INTEGER) AS days_late,
       count(*) AS lines
FROM dated WHERE file_date > tx_date GROUP BY ALL"""

STORE_OPEN_DATES_SQL = """
WITH d AS (
  SELECT store_id, store_num,
    COALESCE(CASE WHEN regexp_full_match(open_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                  THEN CAST(try_strptime(open_date, '%Y-%m-%d') AS DATE) END,
             CASE WHEN regexp_full_match(open_date, '[0-9]{2}-[A-Za-z]{3}-[0-9]{2}')
                  THEN CAST(try_strptime(substr(open_date, 1, 3) || upper(substr(open_date, 4, 1))
                       || lower(substr(open_date, 5, 2)) || '-20' || substr(open_date, 8, 2), '%d-%b-%Y') AS DATE) END
    ) AS open_day,
    COALESCE(CASE WHEN regexp_full_match(close_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                  THEN CAST(try_strptime(close_date, '%Y-%m-%d') AS DATE) END,
             CASE WHEN regexp_full_match(close_date, '[0-9]{2}-[A-Za-z]{3}-[0-9]{2}')
                  THEN CAST(try_strptime(substr(close_date, 1, 3) || upper(substr(close_date, 4, 1))
                       || lower(substr(close_date, 5, 2)) || '-20' || substr(close_date, 8, 2), '%d-%b-%Y') AS DATE) END
    ) AS close_day
  FROM pos_store)
SELECT store_id, store_num, open_day, close_day,
       (close_day IS NULL OR close_day > DATE '2024-12-31') AS open_now FROM d"""

ASSIGN_PRODUCT_IDS_SQL = f"""WITH {_SPLIT}, {_ITEMS},
new_codes AS (SELECT DISTINCT product_code FROM items
              WHERE product_code NOT IN (SELECT product_code FROM pos_product WHERE product_code IS NOT NULL))
SELECT product_id, product_code, false AS is_new FROM pos_product
UNION ALL
SELECT (SELECT coalesce(max(product_id), 0) FROM pos_product)
       + row_number() OVER (ORDER BY encode(product_code)) AS product_id, product_code, true AS is_new
FROM new_codes"""

LAST_WEEK_SALES_SQL = f"""WITH {_SPLIT}, {_ITEMS}, {_SURVIVORS},
bounds AS (SELECT max(CAST(tx_date AS DATE)) AS hi FROM survivors),
new_codes AS (SELECT DISTINCT product_code FROM items
              WHERE product_code NOT IN (SELECT product_code FROM pos_product WHERE product_code IS NOT NULL)),
ext AS (SELECT product_id, product_code FROM pos_product
        UNION ALL
        SELECT (SELECT coalesce(max(product_id), 0) FROM pos_product)
               + row_number() OVER (ORDER BY encode(product_code)), product_code FROM new_codes),
ids AS (SELECT product_code, min(product_id) AS product_id FROM ext GROUP BY product_code),
week AS (SELECT v.* FROM survivors v, bounds b
         WHERE CAST(v.tx_date AS DATE) BETWEEN b.hi - 6 AND b.hi)
SELECT ids.product_id, w.product_code,
       strftime((SELECT hi FROM bounds) - 6, '%Y-%m-%d') AS window_start,
       strftime((SELECT hi FROM bounds), '%Y-%m-%d') AS window_end,
       CAST(sum(CAST(w.amount AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS sales,
       CAST(sum(CAST(w.discount AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS discount,
       count(*) AS lines
FROM week w LEFT JOIN ids ON w.product_code = ids.product_code
GROUP BY ids.product_id, w.product_code"""


PRODUCT_REGISTER_SQL = f"""WITH {_SPLIT}, {_ITEMS},
new_codes AS (SELECT product_code, min(substr(split_part(source_file, '/', 2), 1, 6)) AS first_month FROM items
              WHERE product_code NOT IN (SELECT product_code FROM pos_product) GROUP BY product_code)
SELECT product_id, product_code, NULL AS first_month FROM pos_product
UNION ALL
SELECT (SELECT coalesce(max(product_id), 0) FROM pos_product)
       + row_number() OVER (ORDER BY first_month, encode(product_code)), product_code, first_month FROM new_codes"""

CASHIER_VOIDS_SQL = f"""WITH {_SPLIT}, {_ITEMS}, {_SURVIVORS},
added AS (SELECT store_num, emp_num, CAST(amount AS DECIMAL(18,2)) AS cents, addition_no <= removals AS gone
          FROM numbered WHERE add_remove_flag = 1),
stores AS (SELECT store_num, count(*) AS n, count(*) FILTER (WHERE gone) AS v FROM added GROUP BY ALL),
cashiers AS (SELECT store_num, emp_num, count(*) AS n, count(*) FILTER (WHERE gone) AS v,
                    coalesce(sum(cents) FILTER (WHERE gone), 0) AS amount FROM added GROUP BY ALL)
SELECT store_num, emp_num, c.n AS additions, c.v AS voided, CAST(c.amount AS DECIMAL(18,2)) AS voided_amount,
       c.v / c.n AS void_rate, s.v / s.n AS store_rate, c.v * s.n > 2 * s.v * c.n AS flagged
FROM cashiers c JOIN stores s USING (store_num)"""
