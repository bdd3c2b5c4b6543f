-- uses: load_inflation
SELECT * FROM load_inflation
