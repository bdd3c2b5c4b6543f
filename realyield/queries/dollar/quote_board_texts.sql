-- uses: quote_board
SELECT source_id, place, fx_type, format('${:,.2f}', bid::DOUBLE) AS bid_text, format('${:,.2f}', ask::DOUBLE) AS ask_text,
       format('${:,.2f}', mid::DOUBLE) AS mid_text, format('${:,.2f}', spread::DOUBLE) AS spread_text,
       format('{:.2f}%', if(spread_pct = 0, 0, spread_pct)) AS spread_pct_text,
       strftime(loaded_at, '%d/%m/%Y %H:%M') AS updated_text
FROM quote_board
