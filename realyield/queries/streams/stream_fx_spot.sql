-- uses: load_fx_spot
SELECT * FROM load_fx_spot
