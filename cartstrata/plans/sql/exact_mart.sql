-- The customer mart with decimal spend.
-- uses: marts
SELECT * EXCLUDE (version) FROM marts WHERE version = 'standard'
