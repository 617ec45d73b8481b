"""DuckDB statements of what several jobs return, over the same tables
registered as views under their table names. They are an independent,
single-machine statement of each result, used to check the Spark jobs."""

from __future__ import annotations

from txnrisk.plans.exploration import DROP_INCOMPLETE_COLUMNS

# The merged table: repeated rows removed, inner join on the key, transaction columns first.
_MERGED = """
t AS (SELECT DISTINCT * FROM card_txn),
i AS (SELECT DISTINCT * FROM txn_identity),
m AS (SELECT t.*, i.* EXCLUDE (TransactionID) FROM t JOIN i ON t.TransactionID = i.TransactionID)
"""

PROJECT = "SELECT TransactionID, isFraud AS label, TransactionAMT AS amount, ProductCD FROM card_txn"

CLASS_BALANCE = f"""
WITH {_MERGED}
SELECT isFraud, count(*)::BIGINT AS count,
       count(*)::DOUBLE / (sum(count(*)) OVER ())::DOUBLE AS share
FROM m GROUP BY isFraud
"""


def _fraud_by(col: str) -> str:
    return f"""
WITH {_MERGED}
SELECT {col}, count_if(isFraud = 1)::BIGINT AS count_fraud, count(*)::BIGINT AS count,
       count_if(isFraud = 1)::DOUBLE / count(*)::DOUBLE AS fraud_rate
FROM m WHERE {col} IS NOT NULL GROUP BY {col} HAVING count_if(isFraud = 1) > 0
"""


FRAUD_BY_PRODUCT = _fraud_by("ProductCD")
FRAUD_BY_CARD = _fraud_by("card4")

FRAUD_BY_CATEGORY_REPORT = f"""
WITH {_MERGED},
long AS (
  SELECT 'ProductCD' AS dimension, ProductCD AS level, isFraud FROM m
  UNION ALL SELECT 'card4', card4, isFraud FROM m
)
SELECT dimension, level, count_if(isFraud = 1)::BIGINT AS count_fraud, count(*)::BIGINT AS count,
       count_if(isFraud = 1)::DOUBLE / count(*)::DOUBLE AS fraud_rate
FROM long WHERE level IS NOT NULL GROUP BY dimension, level HAVING count_if(isFraud = 1) > 0
"""

JOIN_MATCH_REPORT = f"""
WITH {_MERGED},
tk AS (SELECT DISTINCT TransactionID FROM card_txn WHERE TransactionID IS NOT NULL),
ik AS (SELECT DISTINCT TransactionID FROM txn_identity WHERE TransactionID IS NOT NULL),
nj AS (SELECT count(*) AS n FROM m),
sides AS (
  SELECT 'transactions' AS side,
         (SELECT count(*) FROM card_txn) AS n_rows,
         (SELECT count(DISTINCT TransactionID) FROM card_txn) AS n_keys,
         (SELECT count(*) FROM card_txn) - (SELECT count(*) FROM t) AS n_repeated,
         (SELECT count(*) FROM tk SEMI JOIN ik USING (TransactionID)) AS n_matched
  UNION ALL
  SELECT 'identities',
         (SELECT count(*) FROM txn_identity),
         (SELECT count(DISTINCT TransactionID) FROM txn_identity),
         (SELECT count(*) FROM txn_identity) - (SELECT count(*) FROM i),
         (SELECT count(*) FROM ik SEMI JOIN tk USING (TransactionID))
)
SELECT side, n_rows::BIGINT AS n_rows, n_keys::BIGINT AS n_keys, n_repeated::BIGINT AS n_repeated,
       n_matched::BIGINT AS n_matched, (n_keys - n_matched)::BIGINT AS n_unmatched,
       (SELECT n FROM nj)::BIGINT AS n_joined
FROM sides
"""

_DOUBLE_COLUMNS = {"TransactionAMT", "card2", "card3", "card5"} | {f"C{i}" for i in range(1, 15)} | {"D1"} | {
    f"V{i}" for i in range(11, 31)
}
DROP_INCOMPLETE_ROWS = (
    "SELECT "
    + ", ".join(DROP_INCOMPLETE_COLUMNS)
    + " FROM card_txn WHERE "
    + " AND ".join(
        f"{c} IS NOT NULL" + (f" AND NOT isnan({c})" if c in _DOUBLE_COLUMNS else "") for c in DROP_INCOMPLETE_COLUMNS
    )
)


def _bucket(salt: str, modulus: int) -> str:
    return f"(CAST(('0x' || substr(md5('{salt}:' || TransactionID::VARCHAR), 1, 8)) AS BIGINT) % {modulus})"


SPLIT = f"""
SELECT TransactionID, CASE WHEN {_bucket('11', 100)} < 70 THEN 'train' ELSE 'test' END AS part
FROM (SELECT DISTINCT TransactionID FROM card_txn)
"""

ASSIGN_FOLDS = f"""
SELECT TransactionID, {_bucket('fold', 4)}::INTEGER AS fold
FROM (SELECT DISTINCT TransactionID FROM card_txn) WHERE {_bucket('11', 100)} < 70
"""


def _levels(cols: list[str]) -> str:
    union = " UNION ALL ".join(f"SELECT '{c}' AS \"column\", {c} AS level FROM t" for c in cols)
    return f"""
t AS (SELECT DISTINCT * FROM card_txn),
long AS ({union}),
freq AS (SELECT "column", level, count(*)::BIGINT AS frequency FROM long WHERE level IS NOT NULL GROUP BY ALL),
lv AS (SELECT *, (row_number() OVER (PARTITION BY "column" ORDER BY frequency DESC, level ASC) - 1)::INTEGER AS index,
              (count(*) OVER (PARTITION BY "column") - 1)::INTEGER AS width FROM freq)
"""


STRING_INDEX = f"""
WITH {_levels(['ProductCD', 'card4', 'card6', 'P_emaildomain'])}
SELECT "column", level, frequency, index FROM lv
"""

ONE_HOT = f"""
WITH {_levels(['ProductCD', 'card6'])},
rows AS (SELECT TransactionID, 'ProductCD' AS "column", ProductCD AS level FROM t
         UNION ALL SELECT TransactionID, 'card6', card6 FROM t)
SELECT r.TransactionID, r."column", lv.width, CASE WHEN lv.index < lv.width THEN lv.index END::INTEGER AS hot
FROM rows r JOIN lv ON r."column" = lv."column" AND r.level = lv.level
"""

# Model scores paired with labels: repeats removed, unmatched rows dropped.
_PAIRS = """
lab AS (SELECT DISTINCT TransactionID, isFraud FROM card_txn),
sc AS (SELECT DISTINCT * FROM model_scores),
p AS (SELECT sc.model_name, sc.TransactionID, lab.isFraud::DOUBLE AS label, sc.score, sc.prediction
      FROM sc JOIN lab ON sc.TransactionID = lab.TransactionID),
hp AS (SELECT * FROM p WHERE prediction IS NOT NULL),
cc AS (SELECT model_name,
              count_if(label = 1 AND prediction = 1) AS tp, count_if(label = 0 AND prediction = 1) AS fp,
              count_if(label = 1 AND prediction = 0) AS fn, count_if(label = 0 AND prediction = 0) AS tn
       FROM hp GROUP BY model_name)
"""

CONFUSION_MATRIX = f"""
WITH {_PAIRS}
SELECT model_name, 0.0::DOUBLE AS label, 0.0::DOUBLE AS prediction, tn::BIGINT AS n FROM cc
UNION ALL SELECT model_name, 0.0::DOUBLE, 1.0::DOUBLE, fp::BIGINT FROM cc
UNION ALL SELECT model_name, 1.0::DOUBLE, 0.0::DOUBLE, fn::BIGINT FROM cc
UNION ALL SELECT model_name, 1.0::DOUBLE, 1.0::DOUBLE, tp::BIGINT FROM cc
"""

ACCURACY = f"""
WITH {_PAIRS}
SELECT model_name, (tp + tn)::DOUBLE / (tp + fp + fn + tn)::DOUBLE AS accuracy FROM cc
"""

CLASS_PRECISION_RECALL = f"""
WITH {_PAIRS}
SELECT model_name, 0.0::DOUBLE AS class,
       coalesce(tn::DOUBLE / nullif(tn + fn, 0), 0.0) AS precision,
       coalesce(tn::DOUBLE / nullif(tn + fp, 0), 0.0) AS recall FROM cc
UNION ALL
SELECT model_name, 1.0::DOUBLE,
       coalesce(tp::DOUBLE / nullif(tp + fp, 0), 0.0),
       coalesce(tp::DOUBLE / nullif(tp + fn, 0), 0.0) FROM cc
"""

WEIGHTED_RECALL = f"""
WITH {_PAIRS}
SELECT model_name,
       coalesce((tp + fn)::DOUBLE / nullif(tp + fp + fn + tn, 0), 0.0) * coalesce(tp::DOUBLE / nullif(tp + fn, 0), 0.0)
     + coalesce((tn + fp)::DOUBLE / nullif(tp + fp + fn + tn, 0), 0.0) * coalesce(tn::DOUBLE / nullif(tn + fp, 0), 0.0)
       AS weighted_recall
FROM cc
"""

_HARD = """
hard AS (
  SELECT model_name, tp, fp, fn, tn,
         tp::DOUBLE / nullif(tp + fn, 0) AS r, tn::DOUBLE / nullif(tn + fp, 0) AS spec,
         tp::DOUBLE / nullif(tp + fp, 0) AS q, (tp + fn)::DOUBLE / nullif(tp + fp + fn + tn, 0) AS pi
  FROM cc),
hard_areas AS (
  SELECT model_name,
         CASE WHEN tp + fn > 0 AND tn + fp > 0 THEN (r + spec) / 2 END AS auc_roc,
         CASE WHEN tp + fn > 0 AND tn + fp > 0 THEN
              CASE WHEN tp + fp = 0 THEN pi ELSE r * q + (1 - r) * (q + pi) / 2 END END AS auc_pr,
         (tp + tn)::DOUBLE / (tp + fp + fn + tn) AS accuracy,
         coalesce(q, 0.0) AS precision_1, coalesce(r, 0.0) AS recall_1
  FROM hard)
"""

HARD_LABEL_AREAS = f"""
WITH {_PAIRS}, {_HARD}
SELECT model_name, auc_roc, auc_pr FROM hard_areas
"""

MISCLASSIFIED = f"""
WITH {_PAIRS}
SELECT model_name, TransactionID, label, score, prediction FROM hp WHERE prediction <> label
"""

# Distinct scores per model with running totals in descending score order.
_CURVE = """
sp AS (SELECT * FROM p WHERE score IS NOT NULL),
pts AS (SELECT model_name, score, count_if(label = 1) AS ps, count_if(label = 0) AS ns FROM sp GROUP BY ALL),
cum AS (
  SELECT *,
         sum(ps) OVER w AS tp, sum(ns) OVER w AS fp,
         sum(ps) OVER (PARTITION BY model_name) AS pos, sum(ns) OVER (PARTITION BY model_name) AS neg
  FROM pts WINDOW w AS (PARTITION BY model_name ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
terms AS (
  SELECT *, tp::DOUBLE / (tp + fp) AS prec,
         coalesce(lag(tp::DOUBLE / (tp + fp)) OVER (PARTITION BY model_name ORDER BY score DESC), tp::DOUBLE / (tp + fp)) AS prev
  FROM cum),
areas AS (
  SELECT model_name,
         CASE WHEN max(pos) > 0 AND max(neg) > 0 THEN
              sum(ns::DOUBLE * ((tp - ps)::DOUBLE + ps::DOUBLE / 2)) / (max(pos)::DOUBLE * max(neg)::DOUBLE) END AS auc_roc,
         CASE WHEN max(pos) > 0 THEN sum(ps::DOUBLE / pos::DOUBLE * (prev + prec) / 2) END AS auc_pr
  FROM terms GROUP BY model_name)
"""

AREA_UNDER_ROC = f"""
WITH {_PAIRS}, {_CURVE}
SELECT model_name, auc_roc FROM areas
"""

AREA_UNDER_PR = f"""
WITH {_PAIRS}, {_CURVE}
SELECT model_name, auc_pr FROM areas
"""

ROC_CURVE = f"""
WITH {_PAIRS}, {_CURVE}
SELECT model_name, score AS threshold, fp::DOUBLE / nullif(neg, 0) AS fpr, tp::DOUBLE / nullif(pos, 0) AS tpr FROM cum
"""

PR_CURVE = f"""
WITH {_PAIRS}, {_CURVE}
SELECT model_name, score AS threshold, tp::DOUBLE / nullif(pos, 0) AS recall, tp::DOUBLE / (tp + fp) AS precision FROM cum
"""

COMPARE_MODELS = f"""
WITH {_PAIRS}, {_CURVE},
cc2 AS (SELECT model_name,
               count_if(label = 1 AND prediction = 1) AS tp, count_if(label = 0 AND prediction = 1) AS fp,
               count_if(label = 1 AND prediction = 0) AS fn, count_if(label = 0 AND prediction = 0) AS tn,
               count(*) AS n_rows
        FROM sp GROUP BY model_name),
h AS (SELECT model_name, n_rows, tp, fp, fn, tn,
             tp::DOUBLE / nullif(tp + fn, 0) AS r, tn::DOUBLE / nullif(tn + fp, 0) AS spec,
             tp::DOUBLE / nullif(tp + fp, 0) AS q, (tp + fn)::DOUBLE / nullif(tp + fp + fn + tn, 0) AS pi
      FROM cc2)
SELECT h.model_name, n_rows::BIGINT AS n_rows, a.auc_roc, a.auc_pr,
       CASE WHEN tp + fn > 0 AND tn + fp > 0 THEN (r + spec) / 2 END AS auc_roc_hard,
       CASE WHEN tp + fn > 0 AND tn + fp > 0 THEN
            CASE WHEN tp + fp = 0 THEN pi ELSE r * q + (1 - r) * (q + pi) / 2 END END AS auc_pr_hard,
       (tp + tn)::DOUBLE / nullif(tp + fp + fn + tn, 0) AS accuracy,
       coalesce(q, 0.0) AS precision_1, coalesce(r, 0.0) AS recall_1
FROM h JOIN areas a ON h.model_name = a.model_name
"""
