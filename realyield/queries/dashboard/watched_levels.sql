-- uses: followed_levels
-- The levels of inflation and of every followed series within each watchlist's window.
SELECT watchlist_id, kind, instrument, panel_date, level FROM followed_levels WHERE age <= days
