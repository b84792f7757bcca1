WITH v AS (
  SELECT account_id,
         [limit_bal, sex, education, marriage, age, pay_0, pay_2, pay_3, pay_4, pay_5, pay_6,
          bill_amt1, bill_amt2, bill_amt3, bill_amt4, bill_amt5, bill_amt6,
          pay_amt1, pay_amt2, pay_amt3, pay_amt4, pay_amt5, pay_amt6]::DOUBLE[] AS vals
  FROM credit_accounts
), names AS (
  SELECT ['limit_bal', 'sex', 'education', 'marriage', 'age', 'pay_0', 'pay_2', 'pay_3', 'pay_4', 'pay_5',
          'pay_6', 'bill_amt1', 'bill_amt2', 'bill_amt3', 'bill_amt4', 'bill_amt5', 'bill_amt6',
          'pay_amt1', 'pay_amt2', 'pay_amt3', 'pay_amt4', 'pay_amt5', 'pay_amt6'] AS n
)
SELECT account_id, CAST(i - 1 AS BIGINT) AS position, n[i] AS feature, vals[i] AS value
FROM v, names, range(1, 24) AS t(i)
