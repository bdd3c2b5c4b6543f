-- uses: first_fund_per_wallet
SELECT * FROM first_fund_per_wallet
JOIN (SELECT DISTINCT payload_id, fetched_at FROM payloads) USING (payload_id)
JOIN wallet_rules USING (wallet)
