-- The mart over all accounts, in the ten published columns.
-- uses: mart_with_aliases
SELECT * EXCLUDE (accounts) FROM mart_with_aliases
