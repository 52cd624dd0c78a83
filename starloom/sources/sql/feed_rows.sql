-- uses: cleaned_rows
SELECT * FROM cleaned_rows WHERE batch_no IS NOT NULL
