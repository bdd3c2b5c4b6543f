-- uses: match_funds_to_wallets
WITH RECURSIVE links AS (
    SELECT DISTINCT a.wallet, b.wallet AS other FROM match_funds_to_wallets a JOIN match_funds_to_wallets b USING (fund)
),
reached (wallet, member) AS (
    SELECT wallet, wallet FROM wallet_rules
    UNION
    SELECT reached.wallet, links.other FROM reached JOIN links ON links.wallet = reached.member
)
SELECT reached.wallet, first(member ORDER BY rules.rule_order, member) AS lead_wallet,
       count(DISTINCT member) AS n_wallets, count(DISTINCT fund) AS n_funds
FROM reached
JOIN wallet_rules rules ON rules.wallet = member
LEFT JOIN match_funds_to_wallets matches ON matches.wallet = member
GROUP BY reached.wallet
