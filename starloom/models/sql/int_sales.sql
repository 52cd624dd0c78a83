-- uses: cleaned_rows
SELECT * EXCLUDE (typed_state, batch_no, exported_at) FROM cleaned_rows WHERE batch_no IS NULL
