-- The mart at the end of each quarter.
-- uses: marts
SELECT TRY_CAST(version AS DATE) AS quarter_start,
       * EXCLUDE (version) REPLACE (total_gasto::DOUBLE AS total_gasto)
FROM marts
WHERE quarter_start IS NOT NULL
