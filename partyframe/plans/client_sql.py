"""Reference SQL (DuckDB dialect) for the client jobs, used by the tests as independent oracles.

Each constant is a complete query over the raw tables ``bank_profiles`` and
``bank_contacts`` registered as views under those names.
"""

from partyframe.functions.hashing import seeded_uniform_sql

_ORDER_PROFILE = (
    "loaded_at DESC, balance DESC NULLS LAST, age DESC NULLS LAST, job DESC NULLS LAST, marital DESC NULLS LAST, "
    "education DESC NULLS LAST, credit_default DESC NULLS LAST, housing DESC NULLS LAST, loan DESC NULLS LAST"
)
_ORDER_CONTACT = (
    "loaded_at DESC, campaign DESC NULLS LAST, duration DESC NULLS LAST, contact DESC NULLS LAST, day DESC NULLS LAST, "
    "month DESC NULLS LAST, pdays DESC NULLS LAST, previous DESC NULLS LAST, poutcome DESC NULLS LAST, y DESC NULLS LAST"
)

CURRENT_PROFILES_CTE = f"""
clean_prof AS (
  SELECT uid, CASE WHEN age BETWEEN 18 AND 100 THEN age END AS age,
         lower(trim(job)) AS job, lower(trim(marital)) AS marital, lower(trim(education)) AS education,
         lower(trim(credit_default)) AS credit_default, balance, lower(trim(housing)) AS housing,
         lower(trim(loan)) AS loan, loaded_at
  FROM bank_profiles),
cur_prof AS (
  SELECT uid, age, job, marital, education, credit_default, balance, housing, loan, loaded_at FROM (
    SELECT *, row_number() OVER (PARTITION BY uid ORDER BY {_ORDER_PROFILE}) AS rn FROM clean_prof) WHERE rn = 1)"""

CURRENT_CONTACTS_CTE = f"""
clean_con AS (
  SELECT uid, lower(trim(contact)) AS contact, day, lower(trim(month)) AS month, duration, campaign, pdays, previous,
         lower(trim(poutcome)) AS poutcome, lower(trim(y)) AS y_text, loaded_at
  FROM bank_contacts),
valid_con AS (
  SELECT uid, contact, day, month, duration, campaign, pdays, previous, poutcome,
         CASE y_text WHEN 'yes' THEN 1 WHEN 'no' THEN 0 END AS y, loaded_at
  FROM clean_con
  WHERE y_text IN ('yes', 'no')
    AND month IN ('jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec')
    AND duration IS NOT NULL AND duration >= 0),
cur_con AS (
  SELECT uid, contact, day, month, duration, campaign, pdays, previous, poutcome, y, loaded_at FROM (
    SELECT *, row_number() OVER (PARTITION BY uid ORDER BY {_ORDER_CONTACT}) AS rn FROM valid_con) WHERE rn = 1)"""

ALIGNED_CTE = f"""{CURRENT_PROFILES_CTE},
{CURRENT_CONTACTS_CTE},
aligned AS (
  SELECT p.uid, p.age, p.job, p.marital, p.education, p.credit_default, p.balance, p.housing, p.loan,
         c.contact, c.day, c.month, c.duration, c.campaign, c.pdays, c.previous, c.poutcome, c.y
  FROM cur_prof p JOIN cur_con c USING (uid))"""

U_SQL = seeded_uniform_sql("uid")

ALIGNED_CLIENT_TABLE_SQL = f"WITH {ALIGNED_CTE} SELECT * FROM aligned"

PROFILES_UPSERT_LATEST_SQL = f"WITH {CURRENT_PROFILES_CTE} SELECT * FROM cur_prof"

CURRENT_VALID_CONTACTS_SQL = f"WITH {CURRENT_CONTACTS_CTE} SELECT * FROM cur_con"

CLEANED_CTE = f"""{ALIGNED_CTE},
enc AS (
  SELECT uid, age, job, marital,
         CASE education WHEN 'primary' THEN 1 WHEN 'secondary' THEN 2 WHEN 'tertiary' THEN 3 END AS education,
         CASE credit_default WHEN 'yes' THEN 1 WHEN 'no' THEN 0 END AS credit_default, balance,
         CASE housing WHEN 'yes' THEN 1 WHEN 'no' THEN 0 END AS housing,
         CASE loan WHEN 'yes' THEN 1 WHEN 'no' THEN 0 END AS loan,
         contact, day,
         CAST(list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], month) AS INTEGER) AS month,
         duration, campaign, pdays, previous, poutcome, y
  FROM aligned),
modes AS (
  SELECT (SELECT education FROM enc WHERE education IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS m_edu,
         (SELECT credit_default FROM enc WHERE credit_default IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS m_def,
         (SELECT housing FROM enc WHERE housing IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS m_hou,
         (SELECT loan FROM enc WHERE loan IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS m_loan),
cleaned AS (
SELECT uid, age, job, marital, coalesce(education, m_edu) AS education, coalesce(credit_default, m_def) AS credit_default,
       balance, coalesce(housing, m_hou) AS housing, coalesce(loan, m_loan) AS loan, contact, day, month, duration,
       campaign, pdays, previous, poutcome, y
FROM enc, modes)"""

CLEANED_CLIENT_FEATURES_SQL = f"WITH {CLEANED_CTE} SELECT * FROM cleaned"

WOE_JOB_SQL = f"""WITH {ALIGNED_CTE},
g AS (SELECT job, count(*) AS rows, sum(y) AS positives, count(*) - sum(y) AS negatives FROM aligned GROUP BY job),
t AS (SELECT sum(positives) AS P, sum(negatives) AS N FROM g),
r AS (SELECT job, rows, positives,
             (CASE WHEN positives = 0 THEN 0.5 ELSE positives END) / P AS pr,
             (CASE WHEN negatives = 0 THEN 0.5 ELSE negatives END) / N AS nr FROM g, t)
SELECT job, rows, positives, ln(pr / nr) AS woe, (pr - nr) * ln(pr / nr) AS iv_part FROM r"""

JOB_SEGMENT_RISK_SQL = f"""WITH {ALIGNED_CTE}
SELECT job, loan, count(*) AS clients, sum(y) AS positives, sum(y) / count(*) AS rate FROM aligned GROUP BY job, loan"""

TRAIN_TEST_SPLIT_SQL = f"""WITH {ALIGNED_CTE}
SELECT uid, CASE WHEN {U_SQL} < 0.8 THEN 'train' ELSE 'test' END AS split FROM aligned"""

EQUAL_WIDTH_BINS_SQL = f"""WITH {ALIGNED_CTE},
tr AS (SELECT min(balance) AS lo, max(balance) AS hi FROM aligned WHERE {U_SQL} < 0.8)
SELECT uid, balance,
       CASE WHEN balance IS NULL THEN NULL
            WHEN balance < lo + (hi - lo) / 3.0 THEN 1
            WHEN balance < lo + 2 * ((hi - lo) / 3.0) THEN 2 ELSE 3 END AS bin
FROM aligned, tr"""

STANDARD_SCALE_SQL = f"""WITH {ALIGNED_CTE},
s AS (SELECT avg(age) ma, stddev_pop(age) sa, avg(balance) mb, stddev_pop(balance) sb, avg(duration) md, stddev_pop(duration) sd,
             avg(campaign) mc, stddev_pop(campaign) sc, avg(pdays) mp, stddev_pop(pdays) sp, avg(previous) mv, stddev_pop(previous) sv
      FROM aligned WHERE {U_SQL} < 0.8)
SELECT uid,
  CASE WHEN sa = 0 THEN CASE WHEN age IS NOT NULL THEN 0.0 END ELSE (age - ma) / sa END AS z_age,
  CASE WHEN sb = 0 THEN CASE WHEN balance IS NOT NULL THEN 0.0 END ELSE (balance - mb) / sb END AS z_balance,
  CASE WHEN sd = 0 THEN CASE WHEN duration IS NOT NULL THEN 0.0 END ELSE (duration - md) / sd END AS z_duration,
  CASE WHEN sc = 0 THEN CASE WHEN campaign IS NOT NULL THEN 0.0 END ELSE (campaign - mc) / sc END AS z_campaign,
  CASE WHEN sp = 0 THEN CASE WHEN pdays IS NOT NULL THEN 0.0 END ELSE (pdays - mp) / sp END AS z_pdays,
  CASE WHEN sv = 0 THEN CASE WHEN previous IS NOT NULL THEN 0.0 END ELSE (previous - mv) / sv END AS z_previous
FROM aligned, s"""

COLUMN_MODE_SQL = f"""WITH {CURRENT_PROFILES_CTE},
long AS (
  SELECT 'job' AS "column", job AS v FROM cur_prof UNION ALL SELECT 'marital', marital FROM cur_prof
  UNION ALL SELECT 'education', education FROM cur_prof UNION ALL SELECT 'credit_default', credit_default FROM cur_prof
  UNION ALL SELECT 'housing', housing FROM cur_prof UNION ALL SELECT 'loan', loan FROM cur_prof),
c AS (SELECT "column", v, count(*) AS n FROM long WHERE v IS NOT NULL GROUP BY 1, 2)
SELECT "column", v AS mode, n AS frequency FROM (
  SELECT *, row_number() OVER (PARTITION BY "column" ORDER BY n DESC, v) AS rn FROM c) WHERE rn = 1"""

LABEL_ENCODE_SQL = f"""WITH {CURRENT_PROFILES_CTE},
levels AS (SELECT job, CAST(row_number() OVER (ORDER BY job) - 1 AS INTEGER) AS job_code
           FROM (SELECT DISTINCT job FROM cur_prof WHERE job IS NOT NULL))
SELECT p.uid, p.job, l.job_code FROM cur_prof p LEFT JOIN levels l USING (job)"""

ONE_HOT_ENCODE_SQL = f"""WITH {CURRENT_PROFILES_CTE},
levels AS (SELECT DISTINCT marital AS level FROM cur_prof WHERE marital IS NOT NULL)
SELECT p.uid, 'marital_' || l.level AS "column", CASE WHEN p.marital = l.level THEN 1 ELSE 0 END AS flag
FROM cur_prof p CROSS JOIN levels l"""

REPLACE_SENTINELS_SQL = """SELECT uid, loaded_at,
  CASE lower(trim(education)) WHEN 'primary' THEN 1 WHEN 'secondary' THEN 2 WHEN 'tertiary' THEN 3 END AS education,
  CASE lower(trim(credit_default)) WHEN 'yes' THEN 1 WHEN 'no' THEN 0 END AS credit_default,
  CASE lower(trim(housing)) WHEN 'yes' THEN 1 WHEN 'no' THEN 0 END AS housing,
  CASE lower(trim(loan)) WHEN 'yes' THEN 1 WHEN 'no' THEN 0 END AS loan
FROM bank_profiles"""

SAMPLE_ROWS_SQL = f"""WITH {CURRENT_PROFILES_CTE}
SELECT uid, loaded_at FROM cur_prof WHERE {U_SQL} < 0.9"""

SELECT_PARTY_VIEW_SQL = f"""WITH {ALIGNED_CTE}
SELECT uid, contact, day, month, duration, campaign, pdays, previous, poutcome, y FROM aligned"""

INTERSECT_COMPOSITE_KEY_SQL = """WITH
p AS (SELECT uid, CAST(date_trunc('month', loaded_at AT TIME ZONE 'UTC') AS TIMESTAMP) AS load_month, count(*) AS profile_rows
      FROM bank_profiles GROUP BY 1, 2),
c AS (SELECT uid, CAST(date_trunc('month', loaded_at AT TIME ZONE 'UTC') AS TIMESTAMP) AS load_month, count(*) AS contact_rows
      FROM bank_contacts GROUP BY 1, 2)
SELECT uid, load_month, profile_rows, contact_rows FROM p JOIN c USING (uid, load_month)"""

PARTY_INTERSECTION_FILES_SQL = """SELECT * FROM bank_profiles
WHERE uid IN (SELECT uid FROM bank_contacts WHERE uid IS NOT NULL)"""

ASSIGN_BATCHES_SQL = f"""WITH {ALIGNED_CTE}
SELECT uid, CAST(floor((row_number() OVER (ORDER BY {U_SQL}, uid) - 1) / 1024) AS BIGINT) AS batch
FROM aligned WHERE {U_SQL} < 0.8"""

INFORMATION_VALUE_RANKING_SQL = f"""WITH {ALIGNED_CTE},
long AS (
  SELECT 'job' AS feature, job AS v, y FROM aligned UNION ALL SELECT 'marital', marital, y FROM aligned
  UNION ALL SELECT 'education', education, y FROM aligned UNION ALL SELECT 'credit_default', credit_default, y FROM aligned
  UNION ALL SELECT 'housing', housing, y FROM aligned UNION ALL SELECT 'loan', loan, y FROM aligned
  UNION ALL SELECT 'contact', contact, y FROM aligned UNION ALL SELECT 'month', month, y FROM aligned
  UNION ALL SELECT 'poutcome', poutcome, y FROM aligned),
g AS (SELECT feature, v, sum(y) AS pos, count(*) - sum(y) AS neg FROM long GROUP BY 1, 2),
t AS (SELECT feature, sum(pos) AS P, sum(neg) AS N FROM g GROUP BY 1),
r AS (SELECT g.feature, (CASE WHEN pos = 0 THEN 0.5 ELSE pos END) / P AS pr, (CASE WHEN neg = 0 THEN 0.5 ELSE neg END) / N AS nr
      FROM g JOIN t USING (feature)),
iv AS (SELECT feature, sum((pr - nr) * ln(pr / nr)) AS iv, count(*) AS groups FROM r GROUP BY 1)
SELECT feature, iv, groups, CAST(rank() OVER (ORDER BY iv DESC) AS INTEGER) AS rank FROM iv"""

STABILITY_INDEX_BALANCE_SQL = f"""WITH {ALIGNED_CTE},
tr AS (SELECT min(balance) AS lo, max(balance) AS hi FROM aligned WHERE {U_SQL} < 0.8),
b AS (SELECT CASE WHEN {U_SQL} < 0.8 THEN 1 ELSE 0 END AS is_train,
             CASE WHEN balance < lo + (hi - lo) / 3.0 THEN 1 WHEN balance < lo + 2 * ((hi - lo) / 3.0) THEN 2 ELSE 3 END AS bin
      FROM aligned, tr WHERE balance IS NOT NULL),
n AS (SELECT sum(is_train) AS e_total, sum(1 - is_train) AS a_total FROM b),
s AS (SELECT bin, greatest(sum(is_train) / any_value(e_total), 1e-6) AS e, greatest(sum(1 - is_train) / any_value(a_total), 1e-6) AS a
      FROM b, n GROUP BY bin)
SELECT CAST(e_total AS BIGINT) AS train_rows, CAST(a_total AS BIGINT) AS test_rows,
       (SELECT sum((a - e) * ln(a / e)) FROM s) AS stability_index
FROM n"""

_PEARSON_COLUMNS = ["age", "balance", "day", "duration", "campaign", "pdays", "previous"]

PEARSON_MATRIX_SQL = (
    f"WITH {ALIGNED_CTE}, c AS (SELECT * FROM aligned WHERE "
    + " AND ".join(f"{x} IS NOT NULL" for x in _PEARSON_COLUMNS)
    + ") "
    + " UNION ALL ".join(
        f"SELECT '{a}' AS col_a, '{b}' AS col_b, CAST(corr({a}, {b}) AS DOUBLE) AS r FROM c"
        for a in _PEARSON_COLUMNS
        for b in _PEARSON_COLUMNS
    )
)

_PROFILED = ["age", "balance", "day", "duration", "campaign", "pdays", "previous", "y"]

TABLE_STATISTICS_SQL = (
    f"WITH {ALIGNED_CTE}, mu AS (SELECT "
    + ", ".join(f"avg({c}) AS mu_{c}" for c in _PROFILED)
    + " FROM aligned) "
    + " UNION ALL ".join(
        f"""SELECT '{c}' AS "column", count({c}) AS count, count(*) - count({c}) AS nulls,
  CAST(min({c}) AS DOUBLE) AS min, CAST(max({c}) AS DOUBLE) AS max, avg({c}) AS mean,
  var_samp({c}) AS variance, stddev_samp({c}) AS std,
  CASE WHEN var_pop({c}) > 0 THEN avg(power({c} - mu_{c}, 3)) / power(var_pop({c}), 1.5) END AS skewness,
  CASE WHEN var_pop({c}) > 0 THEN avg(power({c} - mu_{c}, 4)) / power(var_pop({c}), 2) - 3 END AS kurtosis,
  quantile_cont({c}, 0.25) AS q1, quantile_cont({c}, 0.5) AS median, quantile_cont({c}, 0.75) AS q3
FROM aligned, mu"""
        for c in _PROFILED
    )
)
