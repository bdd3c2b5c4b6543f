-- uses: load_fx_history
SELECT * FROM load_fx_history
