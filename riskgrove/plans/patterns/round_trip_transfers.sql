-- uses: transfer_flows
SELECT a.payer AS first_account, a.payee AS second_account, a.payee AS last_account, 2 AS n_accounts,
       least(a.amount, b.amount) AS circled_amount
FROM transfer_flows a JOIN transfer_flows b ON b.payer = a.payee AND b.payee = a.payer
WHERE a.payer < a.payee
UNION ALL
SELECT a.payer, b.payer, c.payer, 3, least(a.amount, b.amount, c.amount)
FROM transfer_flows a
JOIN transfer_flows b ON b.payer = a.payee
JOIN transfer_flows c ON c.payer = b.payee AND c.payee = a.payer
WHERE a.payer < b.payer AND a.payer < c.payer
