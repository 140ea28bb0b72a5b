-- uses: packed_rows
SELECT * EXCLUDE (split) FROM packed_rows WHERE split = 'test'
