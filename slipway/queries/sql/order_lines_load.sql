-- uses: inserted_lines
SELECT * EXCLUDE (delivery_id, received_at) FROM inserted_lines
