-- uses: keyed_rows
SELECT * FROM keyed_rows WHERE batch_no IS NULL
