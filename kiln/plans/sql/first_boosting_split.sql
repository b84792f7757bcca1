WITH s AS (
  SELECT *,
         ROW_NUMBER() OVER (ORDER BY md5('42:' || CAST(account_id AS VARCHAR)), account_id)
           <= CEIL(0.25::DOUBLE * COUNT(*) OVER ()) AS is_test
  FROM credit_accounts
), t AS (
  SELECT * EXCLUDE (is_test) FROM s WHERE NOT is_test
), pbar AS (
  SELECT AVG(default_payment_next_month::DOUBLE) AS p FROM t
), long AS (
  SELECT feature, v::DOUBLE AS v, default_payment_next_month - (SELECT p FROM pbar) AS r
  FROM (UNPIVOT (SELECT * EXCLUDE (account_id) FROM t)
        ON limit_bal, sex::DOUBLE AS sex, education::DOUBLE AS education, marriage::DOUBLE AS marriage,
           age::DOUBLE AS age, pay_0::DOUBLE AS pay_0, pay_2::DOUBLE AS pay_2, pay_3::DOUBLE AS pay_3,
           pay_4::DOUBLE AS pay_4, pay_5::DOUBLE AS pay_5, pay_6::DOUBLE AS pay_6, bill_amt1, bill_amt2,
           bill_amt3, bill_amt4, bill_amt5, bill_amt6, pay_amt1, pay_amt2, pay_amt3, pay_amt4, pay_amt5, pay_amt6
        INTO NAME feature VALUE v)
), agg AS (
  SELECT feature, v, COUNT(*) AS n, SUM(r) AS r FROM long GROUP BY feature, v
), cum AS (
  SELECT feature, v,
         SUM(n) OVER (PARTITION BY feature ORDER BY v ROWS UNBOUNDED PRECEDING) AS cn,
         SUM(r) OVER (PARTITION BY feature ORDER BY v ROWS UNBOUNDED PRECEDING) AS cr,
         LEAD(v) OVER (PARTITION BY feature ORDER BY v) AS nv,
         SUM(n) OVER (PARTITION BY feature) AS tn,
         SUM(r) OVER (PARTITION BY feature) AS tr
  FROM agg
), cand AS (
  SELECT feature, (v + nv) / 2 AS thr, cn, cr, tn, tr,
         cn * (tn - cn) / tn * POW(cr / cn - (tr - cr) / (tn - cn), 2) AS gain
  FROM cum WHERE nv IS NOT NULL
), ord AS (
  SELECT * FROM (VALUES ('limit_bal', 0), ('sex', 1), ('education', 2), ('marriage', 3), ('age', 4),
    ('pay_0', 5), ('pay_2', 6), ('pay_3', 7), ('pay_4', 8), ('pay_5', 9), ('pay_6', 10), ('bill_amt1', 11),
    ('bill_amt2', 12), ('bill_amt3', 13), ('bill_amt4', 14), ('bill_amt5', 15), ('bill_amt6', 16),
    ('pay_amt1', 17), ('pay_amt2', 18), ('pay_amt3', 19), ('pay_amt4', 20), ('pay_amt5', 21), ('pay_amt6', 22))
    AS o(feature, idx)
), best AS (
  SELECT c.* FROM cand c JOIN ord USING (feature)
  ORDER BY ROUND(gain, 6) DESC, idx, thr LIMIT 1
)
SELECT LN(p / (1 - p)) AS start_margin, feature, thr AS threshold, CAST(cn AS BIGINT) AS left_rows, gain,
       cr / (cn * p * (1 - p)) AS left_value, (tr - cr) / ((tn - cn) * p * (1 - p)) AS right_value
FROM best, pbar
