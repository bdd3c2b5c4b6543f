-- uses: quote_board_texts
SELECT source_id, place, fx_type, symbol || ' ' || fx_type AS title, bid_text, ask_text, spread_text, updated_text
FROM quote_board_texts
JOIN (VALUES ('Oficial', '🏦'), ('Blue', '💵'), ('MEP', '📊'), ('CCL', '💼'), ('Cripto', '₿')) symbols (fx_type, symbol)
    USING (fx_type)
