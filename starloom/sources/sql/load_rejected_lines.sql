-- uses: parsed_export
SELECT file_name, line_text, reason FROM parsed_export WHERE reason IS NOT NULL
